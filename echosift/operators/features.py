"""Build the full feature table from normalized detections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, var_samp

from echosift.functions import features
from echosift.functions.numbers import finite_or_null
from echosift.operators.skew import find_hot_keys
from echosift.operators.tracks import PROFILE_COLUMNS, with_track_profile

AzimuthSpan = tuple[float | None, float | None]


def azimuth_span(detections: DataFrame) -> AzimuthSpan:
    """Return the minimum and maximum azimuth, which bound the azimuth sectors."""
    return tuple(detections.agg(F.min("azimuth_deg"), F.max("azimuth_deg")).first())


def find_span_and_hot_tracks(detections: DataFrame) -> tuple[AzimuthSpan, Column]:
    """Return `azimuth_span` and a predicate for tracks too large for one task, in a single pass over two columns."""
    span_aggs = F.min("azimuth_deg").alias("low"), F.max("azimuth_deg").alias("high")
    is_hot_track, stats = find_hot_keys(detections, ["track_id"], *span_aggs)
    azimuths = [
        azimuth
        for row in stats
        for azimuth in (row.low, row.high)
        if azimuth is not None
    ]
    return (min(azimuths, default=None), max(azimuths, default=None)), is_hot_track


def with_row_features(detections: DataFrame, span: AzimuthSpan) -> DataFrame:
    """Add row-level features. Time features are skipped if there is no ``ts`` column."""
    return detections.withColumns(
        {
            **(features.time_features() if "ts" in detections.columns else {}),
            **features.range_features(),
            "azimuth_sector": features.azimuth_sector(*span),
            **features.doppler_features(),
            **features.signal_features(),
            **features.interaction_features(),
        }
    )


def engineer_features(detections: DataFrame) -> DataFrame:
    """Add all row-level, track-level and table-level features, without filling nulls.

    Track features are skipped if there is no ``track_id`` column. ``rcs_stability`` is constant across the table.
    """
    stability = finite_or_null(1 / (1 + var_samp("rcs_dbsm")))
    low, high, rcs_stability = detections.agg(
        F.min("azimuth_deg"), F.max("azimuth_deg"), stability
    ).first()
    has_tracks = "track_id" in detections.columns
    df = with_row_features(
        with_track_profile(detections) if has_tracks else detections, (low, high)
    )
    trailing_columns = [
        *(PROFILE_COLUMNS if has_tracks else ()),
        *features.interaction_features(),
    ]
    leading_columns = [name for name in df.columns if name not in trailing_columns]
    return df.select(
        *leading_columns,
        *trailing_columns,
        lit(rcs_stability).cast("double").alias("rcs_stability")
    )
