"""Sessionize tracks into segments of continuous radar contact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from echosift.functions.times import seconds, seconds_between
from echosift.operators.cleaning import filter_timestamped
from echosift.operators.ordering import SlicedOrder, running_max, running_sum
from echosift.operators.tracks import filter_tracked

# Six scan intervals. A longer gap means that the track was lost.
MAX_GAP_SECONDS = 30


def to_intervals(returns: DataFrame, id_column: str) -> DataFrame:
    """Convert each conformed return that has a track and a timestamp into a zero-length interval."""
    return filter_timestamped(filter_tracked(returns)).select(
        "track_id",
        col("ts").alias("start_ts"),
        col("ts").alias("end_ts"),
        lit(1).cast("bigint").alias("row_count"),
        col("rcs_dbsm").alias("max_rcs_dbsm"),
        col(id_column).alias("stretch_id"),
    )


def merge_intervals(
    intervals: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Merge a track's intervals that overlap or are at most ``max_gap_seconds`` apart into segments, numbered from 1.

    Segments are also intervals, so stored segments can be merged again with late-arriving returns.
    """
    order = SlicedOrder.sampled(intervals, ["track_id"], ["start_ts", "stretch_id"])
    start = col("start_ts")
    previous_max_end = col("held_until")
    is_new_segment = previous_max_end.isNull() | (
        start > previous_max_end + seconds(max_gap_seconds)
    )
    with_previous_end = order.scan(
        intervals, held_until=running_max(col("end_ts"), include_row=False)
    )
    return (
        order.scan(with_previous_end, segment=running_sum(is_new_segment.cast("int")))
        .groupBy("track_id", "segment")
        .agg(
            F.min(start).alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("row_count").alias("row_count"),
            F.max("max_rcs_dbsm").alias("max_rcs_dbsm"),
            F.max(when(is_new_segment, seconds_between(previous_max_end, start))).alias(
                "gap_before_s"
            ),
        )
    )


def track_segments(
    detections: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Split each track into segments wherever consecutive returns are more than ``max_gap_seconds`` apart."""
    return merge_intervals(to_intervals(detections, "detection_id"), max_gap_seconds)
