"""Tests for the MLlib parameters and output of the built-in queries that fit models.

Each estimator's original parameters are recorded, then it is fitted with fewer, shallower trees to keep tests fast.
"""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.wrapper import JavaEstimator

from echosift.ml.tuning import PRESETS
from echosift.plans import catalog, datasets, models

pytestmark = pytest.mark.filterwarnings("ignore:This model learned from whole tracks")

RECORDED_PARAMS = {
    GBTClassifier: (
        "maxDepth",
        "maxIter",
        "stepSize",
        "subsamplingRate",
        "featureSubsetStrategy",
        "lossType",
        "seed",
    ),
    RandomForestClassifier: (
        "maxDepth",
        "numTrees",
        "minInstancesPerNode",
        "featureSubsetStrategy",
        "seed",
    ),
}
BOOSTED = {(5, 200, 0.1, 0.9, "0.9", "logistic", 42)}
FOREST = {(10, 200, 2, "sqrt", 42)}
LIGHT_FOREST_PARAMS = {(10, 100, 2, "sqrt", 42)}
BOOSTED_GRID = set(
    product((3, 5), (100, 200), [0.1], [0.8], ["0.8"], ["logistic"], [42])
)
FOREST_GRID = set(product((5, 10), (100, 200), (1, 2), ["sqrt"], [42]))
# Boosted grid points that differ only in maxIter are evaluated from a single fit with the largest value.
BOOSTED_SEARCH_PARAMS = {point for point in BOOSTED_GRID if point[1] == 200}
PRIMARY_PARAMS = {(4, 20, 0.3, 0.9, "0.9", "logistic", 42)}
COMPACT_PARAMS = PRIMARY_PARAMS | {(8, 40, 2, "sqrt", 42)}

CELLS = "tn fp fn tp"
METRICS = "accuracy precision recall f1 roc_auc"
PREDICTION_COLUMNS = "prediction confidence target_probability"
PER_MODEL_PREDICTION_COLUMNS = " ".join(
    map(
        "_".join,
        product(("boosted", "forest"), ("prediction", "confidence", "probability")),
    )
)
VERDICT_COLUMNS = "range_verdict rcs_verdict snr_verdict doppler_verdict"
ANALYSIS_COLUMNS = (
    "holdout_targets holdout_clutter feature importance threshold fpr tpr precision"
)
# Query name -> (key columns, other columns, expected estimator parameters).
QUERIES = {
    "training_job": (
        "model",
        f"train_rows val_rows test_rows fit_rows {CELLS} {METRICS}",
        BOOSTED_SEARCH_PARAMS | FOREST_GRID,
    ),
    "full_training_run": (
        "model evaluation",
        f"fit_rows eval_rows eval_targets {CELLS} f1",
        BOOSTED_SEARCH_PARAMS | FOREST_GRID | BOOSTED | FOREST,
    ),
    "training_model_analysis": (
        "model section position",
        ANALYSIS_COLUMNS,
        BOOSTED_SEARCH_PARAMS | FOREST_GRID,
    ),
    "profile_train_report": (
        "model",
        f"total_rows target_rows clutter_rows test_rows {METRICS} is_best cases cases_correct",
        BOOSTED_SEARCH_PARAMS | FOREST_GRID,
    ),
    "grid_search_boosted": (
        "max_depth rounds",
        "mean_f1 is_best test_f1",
        BOOSTED_SEARCH_PARAMS,
    ),
    "grid_search_forest": (
        "max_depth min_leaf_rows trees",
        "mean_f1 is_best test_f1",
        FOREST_GRID,
    ),
    "cross_validate": (
        "model fold",
        "train_rows test_rows test_targets tp fp fn f1 mean_f1 std_f1",
        BOOSTED | FOREST,
    ),
    "train_boosted_trees": (
        "detection_id",
        "label split target_probability prediction",
        BOOSTED,
    ),
    "train_random_forest": (
        "detection_id",
        "label split target_probability prediction",
        FOREST,
    ),
    "top_features": ("model importance_rank", "feature importance", BOOSTED | FOREST),
    "boosting_loss_curve": ("rounds", "train_loss test_loss is_best", BOOSTED),
    "boosting_early_stop": (
        "allowed_rounds",
        f"rounds fit_rows validation_rows test_rows {CELLS} accuracy f1",
        BOOSTED,
    ),
    "train_minimal": (
        "model",
        f"feature_count train_rows test_rows {CELLS} {METRICS}",
        LIGHT_FOREST_PARAMS,
    ),
    "track_context_comparison": (
        "train_context score_context",
        f"test_rows {CELLS} accuracy f1",
        LIGHT_FOREST_PARAMS,
    ),
    "split_leakage_comparison": (
        "split_by",
        f"test_rows {CELLS} accuracy f1",
        LIGHT_FOREST_PARAMS,
    ),
    "sea_state_transfer": (
        "train_sea_state test_sea_state",
        f"train_rows test_rows {CELLS} accuracy f1",
        LIGHT_FOREST_PARAMS,
    ),
    "train_and_check_scenarios": (
        "case_id model",
        f"case_name expected_label {PREDICTION_COLUMNS} is_correct",
        COMPACT_PARAMS,
    ),
    "evaluate_saved_models": (
        "model",
        f"train_rows test_rows test_targets {CELLS} {METRICS}",
        COMPACT_PARAMS,
    ),
    "score_with_saved_models": (
        "message_id model",
        "prediction confidence clutter_probability target_probability models_agree",
        COMPACT_PARAMS,
    ),
    "assess_detections": (
        "message_id",
        f"track_id {PER_MODEL_PREDICTION_COLUMNS} models_agree {VERDICT_COLUMNS}",
        COMPACT_PARAMS,
    ),
    "score_batch_file": (
        "upload_id row_index",
        f"track_id {PREDICTION_COLUMNS}",
        PRIMARY_PARAMS,
    ),
    "score_stream": ("message_id", f"track_id ts {PREDICTION_COLUMNS}", PRIMARY_PARAMS),
}


def get_recorded_params(estimator) -> tuple:
    return tuple(map(estimator.getOrDefault, RECORDED_PARAMS[type(estimator)]))


@pytest.fixture(scope="module")
def asked_for():
    return defaultdict(set)


@pytest.fixture(scope="module")
def finished(spark, small_dir, side_by_side, asked_for, after_observing):
    """Submit all queries and yield a function that waits for the named query and returns its result."""

    def record_params_and_fit_small_model(estimator, df):
        asked_for[spark.sparkContext.getLocalProperty("query")].add(
            get_recorded_params(estimator)
        )
        size_param = "maxIter" if isinstance(estimator, GBTClassifier) else "numTrees"
        return JavaEstimator._fit(
            estimator.setParams(maxDepth=2, **{size_param: 3}), df
        )

    def run_query(name):
        spark.sparkContext.setLocalProperty("query", name)
        return catalog.queries()[name].run(spark, small_dir).toArrow().to_pandas()

    with pytest.MonkeyPatch.context() as patch:
        for estimator_cls in RECORDED_PARAMS:
            patch.setattr(estimator_cls, "_fit", record_params_and_fit_small_model)
        futures = {
            name: side_by_side.submit(inheritable_thread_target(spark)(run_query), name)
            for name in QUERIES
        }
        yield lambda name: futures[name].result()
        side_by_side.shutdown(cancel_futures=True)


def test_covers_all_model_queries_except_full_size_experiments():
    model_queries = {
        name
        for name, query in catalog.queries().items()
        if query.run.__module__ == models.__name__
    }

    assert model_queries - set(QUERIES) == {"classify_vessel_type", "score_live_tracks"}


def test_preset_grids_contain_all_parameter_combinations(spark):
    rates = (0.8, 0.9, 1.0)
    full_boosted = product(
        (3, 5, 7),
        (100, 200, 300),
        (0.01, 0.1, 0.2),
        rates,
        map(str, rates),
        ["logistic"],
        [42],
    )
    full_forest = product(
        (5, 10, 15, 30), (100, 200, 300), (1, 2, 4), ("sqrt", "log2", "all"), [42]
    )

    for name, expected in {
        "small": (BOOSTED_GRID, FOREST_GRID),
        "full": (full_boosted, full_forest),
    }.items():
        for grid, points in zip(PRESETS[name], expected, strict=True):
            assert {
                get_recorded_params(point.estimator()) for point in grid.points
            } == set(points)


@pytest.mark.parametrize("name", QUERIES)
def test_query_params_columns_unique_key_and_invariants(finished, asked_for, name):
    key_cols, value_cols, params = QUERIES[name]

    result = finished(name)

    assert (
        params
        <= asked_for[name]
        <= params | (BOOSTED_GRID if BOOSTED_SEARCH_PARAMS <= params else set())
    )
    assert list(result) == [*key_cols.split(), *value_cols.split()]
    assert len(result) and not result.duplicated(key_cols.split()).any()
    if "eval_rows" in result:
        assert (
            len(result) == 14
            and (
                result.tn + result.fp + result.fn + result.tp == result.eval_rows
            ).all()
        )
    elif "tn" in result:
        assert (result.tn + result.fp + result.fn + result.tp == result.test_rows).all()
        assert np.allclose(result.accuracy * result.test_rows, result.tn + result.tp)
    if "tp" in result:
        assert np.allclose(
            result.f1 * (2 * result.tp + result.fp + result.fn), 2 * result.tp
        )
    if "prediction" in result:
        assert (
            (result.prediction == "target") == (result.target_probability > 0.5)
        ).all()
    if "confidence" in result:
        assert np.allclose(
            result.confidence, 0.5 + abs(result.target_probability - 0.5)
        )
    if "is_best" in result:
        assert result.is_best.sum() == 1


def test_model_analysis_has_ranked_features_and_complete_inner_holdout_curves(finished):
    analysis = finished("training_model_analysis")
    job = finished("training_job").iloc[0]

    assert set(analysis.holdout_targets + analysis.holdout_clutter) == {
        job.train_rows + job.val_rows - job.fit_rows
    }
    assert analysis.model.nunique() == 2
    for _, group in analysis.sort_values("position").groupby("model"):
        ranks = group[group.section == "importance"]
        curve = group[group.section == "curve"]
        tp = curve.tpr * curve.holdout_targets
        fp = curve.fpr * curve.holdout_clutter

        assert (
            ranks.position.tolist() == list(range(1, 16))
            and ranks.importance.is_monotonic_decreasing
        )
        assert (
            curve.position.tolist() == list(range(len(curve)))
            and curve.feature.isna().all()
        )
        assert (
            tp.is_monotonic_increasing
            and fp.is_monotonic_increasing
            and curve.tpr.max() == curve.fpr.max() == 1
        )
        assert np.allclose(curve.precision.iloc[1:], (tp / (tp + fp)).iloc[1:])


def test_saved_models_are_evaluated_on_latest_20_percent(spark, small_dir, finished):
    labels = [
        row.label
        for row in datasets.publish_dataset(spark, small_dir).sort("position").collect()
    ]
    train_count = (8 * len(labels) + 5) // 10

    for row in finished("evaluate_saved_models").itertuples():
        assert row[2:5] == (
            train_count,
            len(labels) - train_count,
            labels[train_count:].count("target"),
        )


def test_assess_detections_matches_saved_model_scores(finished):
    assessments = finished("assess_detections").set_index("message_id").sort_index()
    scores = finished("score_with_saved_models").pivot(
        index="message_id", columns="model", values="target_probability"
    )

    assert np.allclose(
        assessments[["boosted_probability", "forest_probability"]], scores
    )
    assert (
        assessments.models_agree
        == (assessments.boosted_prediction == assessments.forest_prediction)
    ).all()
