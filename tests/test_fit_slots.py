"""Tests for fit concurrency. Models are fitted sequentially when the cluster can cache only one copy of the data."""

import math
from threading import Barrier

import pytest

from echosift.ml import trees
from echosift.ml.holdout import Holdout
from echosift.ml.tuning import Grid
from tests.test_experiments import make_leaky_tracks


def test_two_half_size_folds_run_concurrently_when_cache_holds_one_full_copy(
    spark, monkeypatch
):
    holdout = Holdout.of(make_leaky_tracks(spark), track_context="none")
    original_fit = trees.TrainingData.fit
    row_count = holdout.train.count()
    barrier = Barrier(2, timeout=30)
    arrival_indices = []

    def fit_after_barrier(train_data, settings):
        if len(arrival_indices) < barrier.parties:
            arrival_indices.append(barrier.wait())
        return original_fit(train_data, settings)

    monkeypatch.setattr(trees.TrainingData, "fit", fit_after_barrier)
    monkeypatch.setattr(
        trees,
        "MAX_ROWS_PER_TASK",
        math.ceil(row_count / 4 / spark.sparkContext.defaultParallelism),
    )

    holdout.tune([Grid.over(trees.RandomForest(max_depth=1, trees=1), 2)])

    assert sorted(arrival_indices) == [0, 1]
