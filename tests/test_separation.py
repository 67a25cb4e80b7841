"""Check that per-feature ROC AUC is exact regardless of how the data is partitioned."""

import re

import numpy as np
import pytest

from echosift.operators import separation
from tests.compare import physical_plan

FEATURES = {
    "spread": "hash(id) % 500 + 90 * int(id % 3 = 0)",
    "mostly_zero": "if(id % 7 = 0, id, 0)",
    "constant": "1",
}


def make_feature_matrix(spark, n_rows):
    features = (f"double({expr}) AS {name}" for name, expr in FEATURES.items())
    return spark.range(n_rows, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 'target', 'clutter') AS label", *features
    )


def test_sort_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(separation, "VALUES_PER_TASK", 3)

    plans = (
        physical_plan(
            separation.feature_separation(make_feature_matrix(spark, n), FEATURES)
        )
        for n in (1000, 4000)
    )

    partition_counts = [
        re.findall(r"hashpartitioning\(feature#\d+, slice#\d+, (\d+)\)", plan)
        for plan in plans
    ]
    assert partition_counts == [["1000"], ["4000"]]


def test_auc_over_many_slices_matches_pairwise_auc(spark, monkeypatch):
    monkeypatch.setattr(separation, "ROWS_PER_SLICE", 100)
    features_df = make_feature_matrix(spark, 2000)
    by_label = dict(list(features_df.toPandas().groupby("label")))

    actual = {
        row.feature: row[1:]
        for row in separation.feature_separation(features_df, FEATURES).collect()
    }

    for name in FEATURES:
        targets, clutter = (
            by_label[label][name].to_numpy() for label in ("target", "clutter")
        )
        expected_auc = (np.sign(targets[:, None] - clutter).mean() + 1) / 2
        assert actual[name] == pytest.approx(
            (expected_auc, targets.mean(), clutter.mean()), rel=1e-12
        )
