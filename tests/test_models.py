import csv
import json
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, exp, expr, udf, when

from echosift import cli
from echosift.jobs.batch_scoring import score_uploads
from echosift.jobs.evaluation import run_evaluation
from echosift.ml import trees
from echosift.ml.classifier import DetectionClassifier
from echosift.ml.holdout import Holdout
from echosift.ml.trees import BoostedTrees, RandomForest
from echosift.ml.tuning import Grid
from echosift.operators.curves import evaluate
from echosift.plans import models as queries
from echosift.schema import MEASUREMENTS
from echosift.sources.datasets import CSV_DIALECT
from echosift.sources.tables import (
    read_detections,
    read_live_messages,
    read_feed,
    read_table,
    table_path,
)
from echosift.sources.uploads import uploads_from_table
from echosift.streaming import returns
from tests.compare import assert_same, physical_plan, collect_rows
from tests.station import HEADER

BOOSTED = BoostedTrees(max_depth=3, rounds=6, learning_rate=0.3)
FOREST = RandomForest(max_depth=6, trees=10)


@pytest.fixture(scope="module")
def holdout(spark, typical_dir):
    return Holdout.of(read_detections(spark, typical_dir))


@pytest.fixture(scope="module")
def fitted(holdout):
    return holdout.fit(BOOSTED, FOREST)


@pytest.fixture(scope="module")
def lone(spark, typical_dir):
    return DetectionClassifier.train(read_detections(spark, typical_dir))


@pytest.fixture(scope="module")
def saved(lone, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("saved") / "models")
    lone.save(model_dir)
    return model_dir


def test_both_models_meet_holdout_metric_thresholds(holdout, fitted):
    metrics = evaluate(holdout.test_scores(fitted), ["model"]).collect()

    assert sorted(row.model for row in metrics) == ["boosted_trees", "random_forest"]
    assert all(row.accuracy >= 0.93 and row.roc_auc >= 0.96 for row in metrics)


def test_random_forest_scores_in_session_with_observed_metrics(
    holdout, fitted, after_observing
):
    scored_df = trees.with_probability(holdout.test, fitted.models["random_forest"])

    assert (
        scored_df.where("target_probability BETWEEN 0 AND 1").count()
        == holdout.test.count()
        > 0
    )


def test_fit_is_independent_of_test_labels_and_partitioning(holdout, fitted):
    modified_label = when(col("split") == "test", "target").otherwise(col("label"))
    modified_holdout = replace(
        holdout,
        matrix=holdout.matrix.withColumn("label", modified_label).repartition(3),
    )

    assert_same(
        holdout.scores(modified_holdout.fit(BOOSTED, FOREST)), holdout.scores(fitted)
    )


def test_training_vectors_match_scoring_vectors_without_assembler(holdout):
    training_data = trees.TrainingData.of(
        holdout.train, holdout.features.names, BOOSTED
    )

    training_vectors, scoring_vectors = (
        [
            row.features.toArray()
            for row in df.sort("detection_id").select("features").collect()
        ]
        for df in (
            training_data.rows,
            PipelineModel(training_data.stages).transform(holdout.train),
        )
    )

    assert np.array_equal(
        training_vectors, scoring_vectors
    ) and "UDF(struct(" not in physical_plan(training_data.rows)


def test_fit_concurrency_limit_is_enforced_without_changing_results(
    spark, small_dir, monkeypatch
):
    holdout = Holdout.of(read_detections(spark, small_dir))
    fit = trees.TrainingData.fit
    running = []
    concurrency = []
    grid = Grid.over(replace(FOREST, trees=3), 2, max_depth=(1, 2))

    def spy_fit(training_data, settings):
        running.append(settings)
        model = fit(training_data, settings)
        concurrency.append(len(running))
        running.remove(settings)
        return model

    unlimited = holdout.tune([grid])[1]["random_forest"]
    monkeypatch.setattr(trees.TrainingData, "fit", spy_fit)

    limited = holdout.tune([grid], trees.create_fit_semaphore(holdout.train, 1))[1][
        "random_forest"
    ]

    assert limited.mean_f1 == unlimited.mean_f1 and concurrency == [1] * 5


def test_forest_with_large_leaves_skips_node_id_cache_and_builds_same_trees(
    holdout, monkeypatch
):
    shallow_forest = replace(FOREST, max_depth=3)
    training_data = trees.TrainingData.of(
        holdout.train, holdout.features.names, shallow_forest
    )

    uncached = training_data.fit(shallow_forest).stages[-1]
    monkeypatch.setattr(trees, "UNCACHED_ROWS_PER_LEAF", training_data.rows_per_task)
    cached = training_data.fit(shallow_forest).stages[-1]

    assert cached.getCacheNodeIds() and not uncached.getCacheNodeIds()
    assert (
        uncached.toDebugString.splitlines()[1:] == cached.toDebugString.splitlines()[1:]
    )
    assert uncached.featureImportances == cached.featureImportances


def test_feature_importances_are_ranked_and_sum_to_one(fitted):
    for _, ranked in fitted.top_features(41).toPandas().groupby("model"):
        assert ranked.importance_rank.tolist() == list(range(1, 42))
        assert (
            ranked.importance.is_monotonic_decreasing
            and ranked.importance.sum() == pytest.approx(1)
        )
        assert ranked.feature.head(15).str.contains("rcs").any()


def test_staged_predictions_match_models_fitted_with_same_rounds(holdout, fitted):
    staged_df = trees.with_staged_log_odds(
        holdout.test, fitted.models["boosted_trees"], [2, 6]
    )
    probability = (1 / (1 + exp(-col("log_odds")))).alias("target_probability")

    for rounds, classifier in {
        2: holdout.fit(replace(BOOSTED, rounds=2)),
        6: fitted,
    }.items():
        expected_df = trees.with_probability(
            holdout.test, classifier.models["boosted_trees"]
        )
        assert_same(
            staged_df.where(col("rounds") == rounds).select(
                "detection_id", probability
            ),
            expected_df.select("detection_id", "target_probability"),
        )


def test_training_accepts_single_class_edge_cases_and_rejects_unlabelled_input(
    spark, awkward_dir
):
    detections_df = read_detections(spark, awkward_dir)

    classifier = DetectionClassifier.train(
        detections_df.where("label = 'clutter'"), [BOOSTED, FOREST]
    )

    assert {
        row.prediction
        for row in classifier.score_all(detections_df).select("prediction").collect()
    } == {"clutter"}
    with pytest.raises(ValueError, match="no labelled rows"):
        DetectionClassifier.train(detections_df.where("label = 'unknown'"), [FOREST])


def test_scores_are_identical_after_save_and_load(spark, lone, saved, awkward_dir):
    messages_df = read_live_messages(spark, awkward_dir)

    before, after = (
        collect_rows(classifier.score_all(messages_df).orderBy("message_id", "model"))
        for classifier in (lone, DetectionClassifier.load(spark, saved))
    )

    assert before == after and len(after) == 2 * 900
    for boosted, forest in zip(after[::2], after[1::2]):
        assert (
            boosted["models_agree"]
            == forest["models_agree"]
            == (boosted["prediction"] == forest["prediction"])
        )
        assert boosted["confidence"] == max(
            boosted["clutter_probability"], boosted["target_probability"]
        )


def test_predicts_target_for_high_rcs_and_clutter_for_low_rcs(spark, lone, typical_dir):
    extreme_rcs_df = read_live_messages(spark, typical_dir).where(
        "rcs_dbsm not between -30 and 20"
    )

    scored_df = lone.score_all(
        extreme_rcs_df.withColumn(
            "expected", expr("if(rcs_dbsm > 0, 'target', 'clutter')")
        )
    )

    accuracies = (
        scored_df.groupBy("model")
        .agg(expr("avg(int(prediction = expected)) AS as_expected"))
        .collect()
    )
    assert min(row.as_expected for row in accuracies) >= 0.9


def test_missing_models_are_skipped_on_load_and_raise_on_use(spark, lone, tmp_path):
    replace(lone, models={"random_forest": lone.models["random_forest"]}).save(
        str(tmp_path / "forest")
    )
    forest_only, unfitted = (
        DetectionClassifier.load(spark, str(tmp_path / name))
        for name in ("forest", "nowhere")
    )

    assert (
        list(forest_only.models) == ["random_forest"]
        and forest_only.is_fitted
        and not unfitted.is_fitted
    )
    with pytest.raises(ValueError, match="no model 'boosted_trees'"):
        forest_only.score(spark.range(1), "boosted_trees")
    with pytest.raises(ValueError, match="No model has been fitted"):
        unfitted.score(spark.range(1))
    with pytest.raises(ValueError, match="No model has been fitted"):
        unfitted.save(str(tmp_path / "none"))


def test_score_one_classifies_single_detections(lone, saved, capsys):
    ship = {
        "Range_m": 12000,
        "Azimuth_deg": 45,
        "Elevation_deg": 0.1,
        "Doppler_ms": 8.2,
        "RCS_dBsm": 38,
        "SNR_dB": 22,
    }
    clutter_args = "--range-m 8000 --azimuth-deg 180 --elevation-deg 0 --doppler-ms 0.5 --rcs-dbsm -28 --snr-db 4"

    cli.main(["score-one", saved, *clutter_args.split()])

    assert lone.score_one(ship, "random_forest")["prediction"] == "target"
    result = json.loads(capsys.readouterr().out)
    assert (
        result["boosted_prediction"]
        == result["forest_prediction"]
        == result["rcs_verdict"]
        == "clutter"
    )
    assert (
        result["models_agree"]
        and result["range_verdict"] == "both"
        and result["track_id"]
        and result["ts"]
    )


def test_single_model_returns_prediction_with_null_agreement(lone):
    forest_only = replace(lone, models={"random_forest": lone.models["random_forest"]})
    ship = dict(
        zip(MEASUREMENTS, (40_000, 45, 0.1, None, 38, 22)),
        TrackID="mine",
        ts_iso="2026-03-02T12:00:00+02:00",
    )

    result = forest_only.assess_one(ship)

    assert (result["track_id"], result["ts"], result["forest_prediction"]) == (
        "mine",
        "2026-03-02T10:00:00Z",
        "target",
    )
    assert (
        result["boosted_confidence"]
        is result["models_agree"]
        is result["doppler_verdict"]
        is None
    )
    assert result["range_verdict"] == "neither"


def test_saved_model_evaluation_matches_hand_computed_metrics(spark, saved, tmp_path):
    ship = "12000,45,0.1,8.2,38,22"
    wave = "8000,180,0,0.5,-28,4"
    lines = (
        [f"{ship},target"] * 3
        + [f"{ship},clutter"]
        + [f"{wave},clutter"] * 4
        + [f"{wave},target"] * 2
    )
    (tmp_path / "new.csv").write_text(
        "\n".join([f"{HEADER},Label", *lines, f"{ship},unknown"])
    )

    metrics = run_evaluation(
        spark, saved, str(tmp_path / "new.csv"), str(tmp_path)
    ).collect()

    assert [row[1:] for row in metrics] == [
        pytest.approx((10, 5, 4, 1, 2, 3, 0.7, 0.75, 0.6, 2 / 3, 0.7))
    ] * 2
    report = json.loads((tmp_path / "report.json").read_text())
    assert report["test"]["random_forest"]["confusion_matrix"] == [[4, 1], [2, 3]]
    assert "0.6667" in (tmp_path / "summary.txt").read_text()
    with pytest.raises(SystemExit, match="no saved model"):
        cli.main(
            [
                "evaluate",
                str(tmp_path / "nowhere"),
                str(tmp_path / "new.csv"),
                str(tmp_path),
            ]
        )


def test_saved_model_evaluation_computes_each_timestamp_once(
    spark, small_dir, monkeypatch
):
    detections_df = queries.labelled_detections(spark, small_dir)
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("timestamp_ntz")
    def count_calls(ts):
        udf_calls.add(1)
        return ts

    monkeypatch.setattr(
        queries,
        "labelled_detections",
        lambda *_: detections_df.withColumn("ts", count_calls("ts")),
    )
    monkeypatch.setattr(
        DetectionClassifier,
        "train",
        partial(DetectionClassifier.train, settings=[FOREST]),
    )

    (result,) = queries.evaluate_saved_models(spark, small_dir).collect()

    assert (
        udf_calls.value == result.train_rows + result.test_rows == detections_df.count()
    )


def test_streaming_scores_match_batch_scores(spark, lone, saved, awkward_dir, tmp_path):
    stream_df = read_feed(spark, awkward_dir, "live_returns", files_per_batch=2)

    returns.build_scoring_job(stream_df, saved, str(tmp_path)).catch_up()
    scored_df = returns.build_scoring_job(stream_df, saved, str(tmp_path)).catch_up()

    assert_same(
        scored_df,
        lone.score(read_live_messages(spark, awkward_dir)).select(scored_df.columns),
    )


def test_score_uploads_writes_result_files_and_summary(
    spark, saved, awkward_dir, tmp_path
):
    uploads = uploads_from_table(read_table(spark, awkward_dir, "csv_uploads"))

    scored_df = score_uploads(uploads, saved, str(tmp_path), folder_per_upload=True)

    summary = (
        spark.read.json(str(tmp_path / "summary")).toPandas().set_index("upload_id")
    )
    accepted = summary.query("status == 'accepted'")
    assert accepted.record_count.sum() == scored_df.count()
    assert (
        accepted.predicted_targets + accepted.predicted_clutter == accepted.record_count
    ).all()
    assert (summary.status[5], list(summary.absent_columns[5])) == (
        "rejected",
        ["SNR_dB"],
    )
    (result_file,) = (tmp_path / "results" / "upload_id=8").glob("part-*.csv")
    header, *records = csv.reader(result_file.read_text().splitlines())
    assert header == [
        "Index",
        "TrackID",
        "Prediction",
        "Confidence",
        "Target_Probability",
    ]
    assert [record[:2] for record in records] == [
        ["0", 'a,"b"'],
        ["1", " padded "],
        ["2", ""],
    ]


def test_score_uploads_writes_unpartitioned_results_with_upload_id_column(
    spark, saved, small_dir, tmp_path
):
    scored_df = score_uploads(
        uploads_from_table(read_table(spark, small_dir, "csv_uploads")),
        saved,
        str(tmp_path),
    )

    written_df = (
        spark.read.options(**CSV_DIALECT)
        .schema(scored_df.schema)
        .csv(str(tmp_path / "results"))
    )
    assert_same(written_df, scored_df)
    assert (
        len(written_df.inputFiles())
        == 1
        < written_df.select("upload_id").distinct().count()
    )


def test_cli_scores_dataset(spark, lone, saved, small_dir, tmp_path):
    cli.main(
        ["score", saved, table_path(small_dir, "detections"), str(tmp_path / "scored")]
    )

    assert_same(
        spark.read.parquet(str(tmp_path / "scored")),
        lone.score(read_detections(spark, small_dir)),
    )
