"""Tests for the scan and shuffle overhead of fitting tree ensembles."""

import pytest

from echosift.ml import trees
from echosift.ml.trees import BoostedTrees, RandomForest
from tests.compare import physical_plan

ROWS, FEATURES = 400, ["echo", "noise"]
BOOSTED = BoostedTrees(max_depth=2, rounds=2)
FOREST = RandomForest(max_depth=2, trees=3)


def make_feature_matrix(spark):
    """Build a feature matrix in which rows with high ``echo`` values are mostly targets."""
    label = "if(id % 20 + id % 3 > 12, 'target', 'clutter') AS label"
    columns = (
        "id AS detection_id",
        "double(id % 20) AS echo",
        "double(id % 7) AS noise",
        label,
    )
    return spark.range(ROWS, numPartitions=2).selectExpr(*columns)


def describe_trees(ensemble):
    return ensemble.toDebugString.splitlines()[1:]


@pytest.mark.parametrize(
    "settings", [BOOSTED, FOREST], ids=lambda settings: settings.name
)
def test_fit_shuffles_input_once_and_matches_mllib_trees(spark, settings):
    features_df = make_feature_matrix(spark)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    train_data = trees.TrainingData.of(
        features_df.mapInArrow(count_rows, features_df.schema), FEATURES, settings
    )
    rows_read.value = 0

    model = train_data.fit(settings)

    assert rows_read.value == ROWS
    assert describe_trees(model.stages[-1]) == describe_trees(
        settings.estimator().setLabelCol("y").fit(train_data.rows)
    )


def test_boosting_with_many_rounds_uses_materialized_input_and_builds_same_trees(
    spark, monkeypatch
):
    original_fit, plans = trees.TrainingData.fit, []

    def record_plan_and_fit_small_model(train_data, settings):
        plans.append(physical_plan(train_data.rows))
        return original_fit(train_data, BOOSTED)

    monkeypatch.setattr(trees.TrainingData, "fit", record_plan_and_fit_small_model)

    short_fit, long_fit = (
        trees.fit(settings, make_feature_matrix(spark), FEATURES)
        for settings in (BOOSTED, BoostedTrees())
    )

    assert ["Exchange" in plan for plan in plans] == [True, False]
    assert describe_trees(long_fit.stages[-1]) == describe_trees(short_fit.stages[-1])
