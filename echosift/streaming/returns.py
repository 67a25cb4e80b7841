"""Streaming jobs for the live feed of radar returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from echosift.functions.features import range_features
from echosift.functions.times import truncate_to_hour, seconds
from echosift.ml.classifier import DetectionClassifier
from echosift.operators.cleaning import (
    normalize_returns,
    filter_timestamped,
    deduplicate_deliveries,
    validate_bounds,
)
from echosift.operators.segments import MAX_GAP_SECONDS, to_intervals, merge_intervals
from echosift.operators.skew import group_join
from echosift.operators.tracks import track_profile, filter_tracked
from echosift.schema import MEASUREMENTS
from echosift.session import materialize
from echosift.streaming.runner import AppendJob, UpsertJob

LATE_AFTER_SECONDS = 60


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Normalize the feed and deduplicate it by ``message_id``."""
    return deduplicate_deliveries(normalize_returns(feed), "message_id")


def validation(feed: DataFrame, output: str) -> AppendJob:
    """Build a job that writes the feed to a typed table, flagging invalid measurements and late arrivals."""
    validated = validate_bounds(deduplicate_messages(feed)).select(
        "message_id",
        "track_id",
        *MEASUREMENTS,
        "ts",
        "violations",
        "missing_values",
        (col("is_valid") & col("ts").isNotNull()).alias("is_valid"),
        (col("received_at") > col("ts") + seconds(LATE_AFTER_SECONDS)).alias("is_late"),
    )
    return AppendJob(validated, output)


def build_scoring_job(
    feed: DataFrame, models_path: str, output: str, model_name: str | None = None
) -> AppendJob:
    """Build a job that scores each return independently with a model from ``models_path`` (the primary by default)."""
    classifier = DetectionClassifier.load(
        feed.sparkSession, models_path
    ).for_lone_returns()
    scores = classifier.score(deduplicate_messages(feed), model_name)
    predictions = scores.select(
        "message_id", "track_id", "ts", "prediction", "confidence", "target_probability"
    )
    return AppendJob(predictions, output)


def track_profiles(feed: DataFrame, output: str) -> UpsertJob:
    """Build a job that maintains live track profiles. State is a few statistical moments per track of any length."""
    tracked_returns = filter_tracked(feed).select(
        "message_id", "track_id", *MEASUREMENTS
    )
    return UpsertJob(
        track_profile(deduplicate_messages(tracked_returns)), output, ["track_id"]
    )


def hourly_activity(feed: DataFrame, output: str) -> UpsertJob:
    """Build a job that counts returns and distinct tracks per event-time hour and range bin.

    Streaming does not support distinct counts, so tracks are deduplicated per hour and bin and counted as extra rows.
    """
    group_keys = {
        "hour_start": truncate_to_hour(col("ts")),
        "range_bin": range_features()["range_bin"],
    }
    deliveries = filter_timestamped(normalize_returns(feed)).withColumns(group_keys)
    returns = deduplicate_deliveries(
        deliveries.select("message_id", *group_keys, "snr_db", "rcs_dbsm"), "message_id"
    )
    distinct_tracks = deduplicate_deliveries(
        filter_tracked(deliveries).select(*group_keys, "track_id"),
        *group_keys,
        "track_id",
    )
    activity = (
        returns.unionByName(distinct_tracks, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            count("message_id").alias("row_count"),
            count("track_id").alias("track_count"),
            avg("snr_db").alias("mean_snr_db"),
            F.max("rcs_dbsm").alias("max_rcs_dbsm"),
        )
    )
    return UpsertJob(activity, output, list(group_keys))


class TrackSegmentsJob(UpsertJob):
    """Sessionizes each track into segments, merging stored segments when a late return fills the gap between them.

    A batch reads only the segments of its own tracks. The key includes ``end_ts``, so the scan also skips segments that
    ended before the batch. A segment merged into another remains as a tombstone with a ``row_count`` of 0.
    """

    def __init__(
        self, feed: DataFrame, output: str, max_gap_seconds: int = MAX_GAP_SECONDS
    ):
        intervals = deduplicate_deliveries(
            to_intervals(normalize_returns(feed), "message_id"), "stretch_id"
        )
        super().__init__(
            intervals, output, ["track_id", "end_ts"], clustered_by="track_id"
        )
        self.max_gap_seconds = max_gap_seconds

    def result(self) -> DataFrame:
        return super().result().filter(col("row_count") > 0)

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        if self.table.last_load is None:
            return self._merged(batch)
        affected_segments = self._segments_near(batch)
        merged = materialize(
            self._merged(batch.unionByName(affected_segments, allowMissingColumns=True))
        )
        superseded_segments = affected_segments.join(
            merged, self.table.key, "left_anti"
        )
        return merged.unionByName(superseded_segments.withColumn("row_count", lit(0)))

    def _merged(self, intervals: DataFrame) -> DataFrame:
        return merge_intervals(intervals, self.max_gap_seconds).drop(
            "segment", "gap_before_s"
        )

    def _segments_near(self, batch: DataFrame) -> DataFrame:
        max_gap = seconds(self.max_gap_seconds)
        since = (F.min("start_ts") - max_gap).alias("since")
        until = (F.max("end_ts") + max_gap).alias("until")
        time_ranges = materialize(batch.groupBy("track_id").agg(since, until))
        min_ts = lit(time_ranges.agg(F.min("since").cast("string")).first()[0]).cast(
            "timestamp_ntz"
        )
        candidates = self.table.read_matching(time_ranges).filter(
            (col("end_ts") >= min_ts) & (col("row_count") > 0)
        )
        overlaps = (col("end_ts") >= col("since")) & (col("start_ts") <= col("until"))
        return materialize(
            group_join(candidates, time_ranges, ["track_id"], "inner")
            .filter(overlaps)
            .drop("since", "until")
        )
