"""Maintain each vessel's last position within coverage from its stream of motion reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from echosift.operators.cleaning import deduplicate_deliveries
from echosift.operators.motion import COVERAGE_M, dead_reckon, initial_track_states
from echosift.operators.skew import group_join, prefilter
from echosift.session import materialize
from echosift.sources.keyed_table import KeyedTable
from echosift.streaming.runner import UpsertJob


class DeadReckoningJob(UpsertJob):
    """Computes positions by dead reckoning from reports that may arrive out of order.

    A late report shifts every later position, including the point where the vessel left coverage. The job therefore
    stores the reports and an end-of-day waypoint per track and day. Each batch recomputes the affected tracks from
    their last waypoint before their earliest report in the batch.
    """

    def __init__(
        self,
        feed: DataFrame,
        track_starts: DataFrame,
        output: str,
        coverage_m: float = COVERAGE_M,
    ):
        reports = deduplicate_deliveries(feed, "report_id").withColumn(
            "day", col("reported_at").cast("date")
        )
        super().__init__(reports, output, ["track_id"])
        self.reports = KeyedTable(
            self.spark,
            f"{output}/reports",
            ["track_id", "day", "report_id"],
            "track_id",
        )
        self.waypoints = KeyedTable(
            self.spark, f"{output}/waypoints", ["track_id", "day"], "track_id"
        )
        self.track_starts = track_starts
        self.coverage_m = coverage_m

    def changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        replay_bounds = materialize(
            batch.groupBy("track_id").agg(F.min("day").alias("from_day"))
        )
        replay_reports = (
            batch
            if self.table.last_load is None
            else batch.unionByName(self._reports_since(replay_bounds))
        )
        waypoints = materialize(
            self._reckon(
                replay_reports, materialize(self._waypoints_before(replay_bounds))
            )
        )
        self.reports.upsert(batch_id, batch)
        self.waypoints.upsert(batch_id, waypoints)
        return _latest(waypoints).select(
            "track_id",
            col("step").alias("report_count"),
            "left_coverage",
            coalesce("covered.step", lit(0)).alias("covered_steps"),
            col("covered.reported_at").alias("last_reported_at"),
            "covered.x_m",
            "covered.y_m",
        )

    def _reports_since(self, replay_bounds: DataFrame) -> DataFrame:
        """Read the stored reports for the days to recompute, skipping files for other tracks and earlier days."""
        min_day = lit(replay_bounds.agg(F.min("from_day")).first()[0])
        candidates = self.reports.read_matching(replay_bounds).filter(
            col("day") >= min_day
        )
        replay_reports = group_join(
            candidates, replay_bounds, ["track_id"], "inner"
        ).filter(col("day") >= col("from_day"))
        return materialize(replay_reports.drop("from_day"))

    def _waypoints_before(self, replay_bounds: DataFrame) -> DataFrame:
        """Return each track's latest waypoint unaffected by the batch, falling back to its initial state."""
        null_position = lit(None).cast(
            "struct<step bigint, reported_at timestamp_ntz, x_m double, y_m double>"
        )
        initial_states = prefilter(
            initial_track_states(self.track_starts), replay_bounds, "track_id"
        ).join(replay_bounds, "track_id", "left_semi")
        start_states = initial_states.withColumn("covered", null_position)
        if self.waypoints.last_load is None:
            return start_states
        prior_waypoints = (
            self.waypoints.read_matching(replay_bounds)
            .join(replay_bounds, "track_id")
            .filter("day < from_day")
        )
        return _latest(
            start_states.unionByName(prior_waypoints.select(*start_states.columns))
        )

    def _reckon(self, reports: DataFrame, start_states: DataFrame) -> DataFrame:
        """Compute daily waypoints from ``reports``, carrying the last in-coverage position forward in ``covered``."""
        positions = dead_reckon(reports, start_states.drop("covered"), self.coverage_m)
        covered_position = when(
            ~col("left_coverage"), struct("step", "reported_at", "x_m", "y_m")
        )
        daily_waypoints = positions.groupBy(
            "track_id", col("reported_at").cast("date").alias("day")
        ).agg(
            *(
                max_by(name, "step").alias(name)
                for name in ("step", "x_m", "y_m", "left_coverage")
            ),
            F.max(covered_position).alias("covered"),
        )
        running_window = Window.partitionBy("track_id").orderBy("step")
        return (
            daily_waypoints.unionByName(start_states, allowMissingColumns=True)
            .withColumn("covered", F.max("covered").over(running_window))
            .filter(col("day").isNotNull())
        )


def _latest(waypoints: DataFrame) -> DataFrame:
    return (
        waypoints.groupBy("track_id")
        .agg(max_by(struct("*"), "step").alias("last"))
        .select("last.*")
    )
