"""Compare conformed detections with the expected signatures of sea clutter and each vessel class."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from echosift.functions import radar
from echosift.functions.numbers import finite_or_null
from echosift.operators.cleaning import names_where
from echosift.operators.layout import alias_columns
from echosift.operators.skew import group_join, prefilter
from echosift.operators.tracks import filter_tracked
from echosift.schema import CLUTTER, TARGET

KNOTS_TO_MS = 0.514444


class VesselClass(NamedTuple):
    min_rcs_dbsm: float
    max_rcs_dbsm: float
    top_speed_knots: float


# Radar cross-section (RCS) band and top speed for each vessel class.
VESSEL_CLASSES = {
    "small_boat": VesselClass(5, 15, 25),
    "fishing_vessel": VesselClass(15, 25, 15),
    "cargo_ship": VesselClass(30, 45, 20),
    "tanker": VesselClass(35, 50, 16),
    "cruise_ship": VesselClass(40, 55, 25),
    "naval_vessel": VesselClass(20, 35, 35),
}

# Typical value range for each parameter and label. Bounds are inclusive.
TYPICAL_BANDS = {
    "range_km": {CLUTTER: (0.5, 30), TARGET: (2, 25)},
    "rcs_dbsm": {CLUTTER: (-50, -20), TARGET: (5, 50)},
    "snr_db": {CLUTTER: (-5, 10), TARGET: (10, 40)},
    "doppler_abs": {CLUTTER: (0, 2), TARGET: (2, 30)},
}


def with_sea_state(detections: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the ``sea_state`` of each detection's run, null if the run or its setting is unknown."""
    return group_join(
        detections, runs.select("run_id", "environment_config.sea_state"), ["run_id"]
    )


def with_expected_snr(
    detections: DataFrame, runs: DataFrame, offset_db: float = 0.0
) -> DataFrame:
    """Add ``expected_snr_db``, computed from the run's radar settings plus ``offset_db``, and ``residual_db``."""
    configs = runs.select(
        "run_id", *(f"radar_config.{name}" for name in radar.DEFAULT_RADAR)
    )
    settings = {
        name: coalesce(finite_or_null(name), lit(default))
        for name, default in radar.DEFAULT_RADAR.items()
    }
    expected_snr = (
        radar.expected_snr_db(col("range_m"), col("rcs_dbsm"), **settings) + offset_db
    )
    return (
        group_join(detections, configs, ["run_id"])
        .select(*detections.columns, expected_snr.alias("expected_snr_db"))
        .withColumn("residual_db", col("snr_db") - col("expected_snr_db"))
    )


def with_clutter_baseline(detections: DataFrame) -> DataFrame:
    """Add the clutter baseline and each detection's deviation from it. A null ``sea_state`` defaults to moderate."""
    sea_state = coalesce("sea_state", lit(radar.DEFAULT_SEA_STATE))
    baseline = radar.clutter_rcs_dbsm(col("range_m"), col("azimuth_deg"), sea_state)
    return detections.withColumns(
        {
            "sea_state": sea_state,
            "baseline_dbsm": baseline,
            "rcs_excess_db": col("rcs_dbsm") - baseline,
            "doppler_sigmas": try_divide(
                "doppler_ms", radar.clutter_doppler_spread(sea_state)
            ),
        }
    )


def typical_values() -> dict[str, Column]:
    """Return the column expression for each parameter in `TYPICAL_BANDS`."""
    derived = {"range_km": col("range_m") / 1000, "doppler_abs": F.abs("doppler_ms")}
    return {
        parameter: derived.get(parameter, col(parameter)) for parameter in TYPICAL_BANDS
    }


def classify_by_typical_band(parameter: str) -> Column:
    """Classify a parameter's value as typical of ``clutter``, ``target``, ``both`` or ``neither``; null if missing."""
    value = typical_values()[parameter]
    in_clutter_band, in_target_band = (
        value.between(*TYPICAL_BANDS[parameter][label]) for label in (CLUTTER, TARGET)
    )
    return (
        when(in_clutter_band & in_target_band, "both")
        .when(in_clutter_band, CLUTTER)
        .when(in_target_band, TARGET)
        .when(value.isNotNull(), "neither")
    )


def typical_range_check(
    detections: DataFrame, id_column: str = "detection_id"
) -> DataFrame:
    """Return one row per detection and parameter, with its value and its `classify_by_typical_band` result."""
    checks = [
        struct(
            *alias_columns(
                {
                    "parameter": lit(name),
                    "parameter_value": value,
                    "verdict": classify_by_typical_band(name),
                }
            )
        )
        for name, value in typical_values().items()
    ]
    return detections.select(id_column, inline(array(*checks)))


def track_signatures(detections: DataFrame) -> DataFrame:
    """Compute the row count, mean RCS and maximum radial speed of each track."""
    # Clamp the mean to [min, max] so that rounding error cannot push the mean of equal values outside a band.
    mean_rcs = greatest(F.min("rcs_dbsm"), least(avg("rcs_dbsm"), F.max("rcs_dbsm")))
    return (
        filter_tracked(detections)
        .groupBy("track_id")
        .agg(
            count("*").alias("row_count"),
            mean_rcs.alias("mean_rcs_dbsm"),
            F.max(F.abs("doppler_ms")).alias("max_doppler_ms"),
        )
    )


def vessel_class_candidates(detections: DataFrame) -> DataFrame:
    """List the vessel classes whose RCS band and top speed match each track, in alphabetical order."""
    class_matches = {
        name: _fits_rcs(name) & _fits_speed(name) for name in sorted(VESSEL_CLASSES)
    }
    return (
        track_signatures(detections)
        .drop("row_count")
        .withColumn("candidates", names_where(class_matches))
    )


def declared_class_check(vessels: DataFrame, detections: DataFrame) -> DataFrame:
    """Validate each registered vessel's declared type against its detections and store the result in ``verdict``."""
    declared_type = col("vessel_type")
    fits_rcs = array_contains(
        names_where({name: _fits_rcs(name) for name in VESSEL_CLASSES}), declared_type
    )
    fits_speed = array_contains(
        names_where({name: _fits_speed(name) for name in VESSEL_CLASSES}), declared_type
    )
    verdict = (
        when(
            declared_type.isNull() | ~declared_type.isin(*VESSEL_CLASSES),
            "unknown_type",
        )
        .when(
            col("mean_rcs_dbsm").isNull() | col("max_doppler_ms").isNull(),
            "not_measured",
        )
        .when(~fits_rcs, "wrong_rcs")
        .when(~fits_speed, "too_fast")
        .otherwise("consistent")
    )
    return (
        vessels.select("track_id", "vessel_type")
        .join(
            track_signatures(prefilter(detections, vessels, "track_id")),
            "track_id",
            "left",
        )
        .withColumns({"row_count": coalesce("row_count", lit(0)), "verdict": verdict})
    )


def _fits_rcs(vessel_class: str) -> Column:
    limits = VESSEL_CLASSES[vessel_class]
    return col("mean_rcs_dbsm").between(limits.min_rcs_dbsm, limits.max_rcs_dbsm)


def _fits_speed(vessel_class: str) -> Column:
    return (
        col("max_doppler_ms")
        <= VESSEL_CLASSES[vessel_class].top_speed_knots * KNOTS_TO_MS
    )
