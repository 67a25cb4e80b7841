"""Tests for hyperparameter tuning and multi-model experiments, using small ensembles."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import lit
from echosift.ml import tuning
from echosift.ml.holdout import Holdout
from echosift.ml.trees import BoostedTrees, RandomForest
from echosift.ml.vessel_types import classify_vessel_type
from echosift.operators.signatures import with_sea_state
from echosift.operators.splits import HOLDOUT_RATIOS, track_grouped_split
from echosift.plans import models as queries
from echosift.schema import MEASUREMENTS
from echosift.sources.tables import read_detections, read_table

BOOSTED = BoostedTrees(max_depth=3, rounds=6, learning_rate=0.3)
FOREST = RandomForest(max_depth=6, trees=10)
SECTOR_FOREST = RandomForest(max_depth=2, trees=3, features_per_split="all")
OVERFIT_FOREST = RandomForest(
    max_depth=14, min_leaf_rows=1, trees=5, features_per_split="all"
)


def make_returns(spark, count, **columns):
    """Build radar returns with measurements defaulting to 1. ``columns`` maps names to SQL expressions over ``id``."""
    exprs = {"detection_id": "id", **dict.fromkeys(MEASUREMENTS, "1D"), **columns}
    return spark.range(count, numPartitions=2).selectExpr(
        *(f"{expr} AS {name}" for name, expr in exprs.items())
    )


def make_returns_with_azimuth_gap(spark):
    """Build returns with targets above 315 degrees. Sea state 1 covers all azimuths; sea state 3 only 300 to 360."""
    azimuth = "double(if(id % 2 = 0, id div 2 % 361, 300 + id div 2 % 61))"
    label = f"if({azimuth} > 315, 'target', 'clutter')"
    return make_returns(
        spark, 2888, sea_state="int(1 + 2 * (id % 2))", azimuth_deg=azimuth, label=label
    )


def make_leaky_tracks(spark):
    """Build tracks with arbitrary labels and constant per-track measurements that leak track identity."""
    feature_exprs = {
        name: f"double(pmod(hash(id % 150, '{name}'), 30))"
        for name in ("range_m", "rcs_dbsm", "snr_db")
    }
    label = "if(id % 2 = 0, 'target', 'clutter')"
    return make_returns(
        spark, 1500, track_id="string(id % 150)", label=label, **feature_exprs
    )


@pytest.fixture(scope="module")
def archive(spark, typical_dir):
    return read_detections(spark, typical_dir)


@pytest.fixture(scope="module")
def holdout(archive):
    return Holdout.of(archive)


def test_preset_grids_have_expected_sizes_and_fold_counts():
    sizes = {
        name: [(len(set(grid.points)), grid.folds) for grid in grids]
        for name, grids in tuning.PRESETS.items()
    }

    assert sizes == {"small": [(4, 2), (8, 2)], "full": [(243, 3), (108, 3)]}


def test_vessel_type_is_not_predicted_without_labelled_vessels(spark, awkward_dir):
    vessels_df = read_table(spark, awkward_dir, "track_starts").withColumn(
        "vessel_type", lit("tug")
    )

    tracks = classify_vessel_type(
        vessels_df, read_detections(spark, awkward_dir)
    ).collect()

    assert {row[2:] for row in tracks} == {("unlabelled", None, None)}
