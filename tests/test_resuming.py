"""Tests for resuming an interrupted run without repeating completed work, and for early stopping in boosting."""

import json
from dataclasses import replace

import pytest

from echosift import cli
from echosift.ml import trees
from echosift.ml.holdout import Holdout
from echosift.ml.trees import BoostedTrees, RandomForest
from echosift.ml.trials import TrialLog
from echosift.ml.tuning import PRESETS, Grid
from echosift.sources.tables import read_detections, read_table, table_path

FOREST = RandomForest(max_depth=3, trees=3)
GRIDS = (
    Grid.over(BoostedTrees(max_depth=2), 2, rounds=(1, 2)),
    Grid.over(FOREST, 2, max_depth=(1, 3)),
)


@pytest.fixture
def fits(monkeypatch):
    """Record the settings passed to each ``TrainingData.fit`` call."""
    fit_calls = []
    original_fit = trees.TrainingData.fit

    def spy_fit(training_data, settings):
        fit_calls.append(settings)
        return original_fit(training_data, settings)

    monkeypatch.setattr(trees.TrainingData, "fit", spy_fit)
    return fit_calls


@pytest.fixture(scope="module")
def holdout(spark, small_dir):
    return Holdout.of(read_detections(spark, small_dir), track_context="none")


def test_resumed_search_skips_completed_fits_and_selects_same_params(
    spark, holdout, tmp_path, monkeypatch
):
    fit_calls = []
    original_fit = trees.TrainingData.fit

    def fail_on_fourth_fit(training_data, settings):
        fit_calls.append(settings)
        if len(fit_calls) == 4:
            raise OSError("This stop is made up for the test.")
        return original_fit(training_data, settings)

    def run_search():
        return holdout.tune(
            GRIDS[1:],
            trees.create_fit_semaphore(holdout.train, 1),
            TrialLog.of(str(tmp_path), holdout.matrix),
        )

    _, uninterrupted = holdout.tune(GRIDS[1:])
    monkeypatch.setattr(trees.TrainingData, "fit", fail_on_fourth_fit)
    with pytest.raises(OSError, match="made up"):
        run_search()
    assert (
        spark.read.json(f"{tmp_path}/*/outcomes")
        .filter("purpose = 'tuning' AND outcome.f1[0] >= 0")
        .count()
        == 3
    )

    _, resumed = run_search()

    assert len(fit_calls) == 4 + 2
    assert replace(resumed[FOREST.name], model=None) == replace(
        uninterrupted[FOREST.name], model=None
    )


def test_trial_log_is_keyed_by_data_and_settings_regardless_of_order(
    spark, small_dir, tmp_path
):
    df = read_table(spark, small_dir, "detections")
    modified_dfs = [
        df.filter("detection_id <> 5"),
        df.replace("target", "clutter"),
        df.union(df),
    ]

    log = TrialLog.of(str(tmp_path), df, track_context="row")

    assert log == TrialLog.of(
        str(tmp_path), df.repartition(3).select(df.columns[::-1]), track_context="row"
    )
    assert log != TrialLog.of(str(tmp_path), df, track_context="track")
    assert all(
        log != TrialLog.of(str(tmp_path), modified_df, track_context="row")
        for modified_df in modified_dfs
    )


@pytest.mark.parametrize(
    "options, grids, folds, parallel_fits",
    [
        ([], "full", 5, None),
        (["--small-grids"], "small", 5, None),
        (["--preset", "quick"], "full", None, None),
        (["--preset", "low-memory"], "small", None, 1),
    ],
)
def test_cli_applies_presets(
    spark, small_dir, tmp_path, monkeypatch, options, grids, folds, parallel_fits
):
    calls = []
    dataset_path = table_path(small_dir, "detections")
    monkeypatch.setattr(cli, "run_in_full", lambda *args: calls.append(args))

    cli.main(["full-run", dataset_path, str(tmp_path), "--sea-state", "3", *options])

    ((df, _, _, config, _),) = calls
    assert (config.grids, config.cross_validation_folds, config.parallel_fits) == (
        PRESETS[grids],
        folds,
        parallel_fits,
    )
    assert config.save_splits and df.count() == spark.read.parquet(dataset_path).count()
