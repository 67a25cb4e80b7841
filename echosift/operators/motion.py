"""Vessel positions and kinematics, derived from vessel reports and conformed radar returns.

Tracks are processed in time order using ``SlicedOrder``, so that a long track is distributed across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    hypot,
    lit,
    pmod,
    struct,
    try_divide,
    when,
)

from echosift.functions.geometry import bearing, radial_speed, polar_to_cartesian
from echosift.functions.numbers import finite_or_null
from echosift.functions.times import seconds_between
from echosift.operators.cleaning import filter_timestamped, deduplicate_deliveries
from echosift.operators.ordering import (
    SLICE_COLUMN,
    SlicedOrder,
    last_non_null,
    running_max,
    running_sum,
)
from echosift.operators.skew import prefilter
from echosift.operators.tracks import filter_tracked
from echosift.session import materialize

SCAN_SECONDS = 5.0
COVERAGE_M = 50000.0
# Heading is undefined for displacements shorter than this.
MIN_MOVE_M = 0.001
# Heading changes below this are treated as steering corrections rather than course changes.
MIN_TURN_DEG = 5.0


def with_position(returns: DataFrame) -> DataFrame:
    """Add the Cartesian coordinates ``x_m`` and ``y_m``, which are null if range or azimuth is missing."""
    x, y = polar_to_cartesian(col("range_m"), col("azimuth_deg"))
    return returns.withColumns({"x_m": x, "y_m": y})


def polar_position() -> tuple[Column, Column]:
    """Convert ``x_m`` and ``y_m`` to range and azimuth."""
    x, y = col("x_m"), col("y_m")
    return hypot(x, y), bearing(x, y)


def initial_track_states(track_starts: DataFrame) -> DataFrame:
    """Return the state before the first report for each track with a valid registered start position."""
    x, y = polar_to_cartesian(
        finite_or_null("start_range_m"), finite_or_null("start_azimuth_deg")
    )
    step = lit(0).cast("bigint").alias("step")
    left_coverage = lit(False).alias("left_coverage")
    return track_starts.select(
        "track_id", step, x.alias("x_m"), y.alias("y_m"), left_coverage
    ).dropna()


def dead_reckon(
    reports: DataFrame, initial_states: DataFrame, coverage_m: float | None = None
) -> DataFrame:
    """Compute the ``step`` and resulting position of each deduplicated report by dead reckoning.

    Tracks start from ``initial_states`` (see :func:`initial_track_states`), and those without one are dropped. Reports
    are applied in order of timestamp, then id. A report missing speed or heading leaves the position unchanged.
    If ``coverage_m`` is set, ``left_coverage`` flags whether the track has exceeded that range at or before this step.
    """
    reports = reports.select(
        "report_id",
        "track_id",
        "reported_at",
        *(
            finite_or_null(name).alias(name)
            for name in ("speed_ms", "heading_deg", "dt_s")
        ),
    )
    order = SlicedOrder.sampled(reports, ["track_id"], ["reported_at", "report_id"])
    dx, dy = polar_to_cartesian(
        col("speed_ms") * coalesce("dt_s", lit(SCAN_SECONDS)), col("heading_deg")
    )
    displacements = deduplicate_deliveries(reports, "report_id").withColumns(
        {"step": lit(1), "x_m": coalesce(dx, lit(0.0)), "y_m": coalesce(dy, lit(0.0))}
    )
    # Initial states have a null timestamp, so they sort first and seed the running sums. This avoids a join on the
    # skewed track id.
    positions = order.scan(
        displacements.drop("dt_s").unionByName(
            initial_states, allowMissingColumns=True
        ),
        step=running_sum(col("step")),
        x_m=running_sum(col("x_m")),
        y_m=running_sum(col("y_m")),
        left_coverage=running_max(col("left_coverage")),
    )
    range_m, azimuth_deg = polar_position()
    positions = positions.dropna(subset=["report_id", "left_coverage"]).withColumns(
        {"range_m": range_m, "azimuth_deg": azimuth_deg}
    )
    if coverage_m is None:
        return positions.drop(SLICE_COLUMN, "left_coverage")
    out_of_coverage = col("left_coverage") | (col("range_m") > coverage_m)
    return order.scan(positions, left_coverage=running_max(out_of_coverage)).drop(
        SLICE_COLUMN
    )


def coverage_cutoff(
    reports: DataFrame, initial_states: DataFrame, coverage_m: float = COVERAGE_M
) -> DataFrame:
    """Dead-reckon each track until it first leaves coverage. Later positions are dropped even if it re-enters."""
    return (
        dead_reckon(reports, initial_states, coverage_m)
        .filter(~col("left_coverage"))
        .drop("left_coverage")
    )


def with_expected_doppler(positions: DataFrame) -> DataFrame:
    """Add the radial speed that the radar is expected to measure at each dead-reckoned position."""
    expected = radial_speed(col("speed_ms"), col("heading_deg"), col("azimuth_deg"))
    return positions.withColumn("expected_doppler_ms", expected)


def motion_residuals(detections: DataFrame, positions: DataFrame) -> DataFrame:
    """Compare each detection with its track's latest dead-reckoned position at or before the detection time.

    This as-of join unions both inputs and forward-fills reports in time order, so it generates no candidate pairs.
    """
    report = struct("report_id", "reported_at", "x_m", "y_m", "expected_doppler_ms")
    reports = materialize(
        with_expected_doppler(positions).select("track_id", report.alias("report"))
    )
    tracked_detections = prefilter(
        filter_tracked(detections),
        materialize(reports.select("track_id").distinct()),
        "track_id",
    )
    events = filter_timestamped(
        tracked_detections.select(
            "detection_id", "track_id", "ts", "range_m", "azimuth_deg", "doppler_ms"
        )
    ).unionByName(
        reports.select("*", col("report.reported_at").alias("ts"), "report.report_id"),
        allowMissingColumns=True,
    )
    # Reports have a null detection id, so they sort before detections with the same timestamp.
    order = SlicedOrder.sampled(
        events, ["track_id"], ["ts", "detection_id", "report_id"]
    )
    matched = order.scan(events, report=last_non_null(col("report"))).dropna(
        subset=["detection_id", "report"]
    )
    return with_position(matched).select(
        "detection_id",
        "track_id",
        "report.report_id",
        seconds_between(col("report.reported_at"), col("ts")).alias("age_s"),
        hypot(col("x_m") - col("report.x_m"), col("y_m") - col("report.y_m")).alias(
            "position_error_m"
        ),
        (col("doppler_ms") - col("report.expected_doppler_ms")).alias(
            "doppler_error_ms"
        ),
    )


def course_changes(reports: DataFrame, min_turn_deg: float = MIN_TURN_DEG) -> DataFrame:
    """Summarize each vessel's turn frequency and magnitude across consecutive reports that have a heading.

    A change is the smallest angle between two headings, and counts as a turn if it exceeds ``min_turn_deg``.
    """
    headings = reports.select(
        "report_id",
        "track_id",
        "reported_at",
        finite_or_null("heading_deg").alias("heading"),
    ).dropna()
    order = SlicedOrder.sampled(headings, ["track_id"], ["reported_at", "report_id"])
    legs = order.scan(
        deduplicate_deliveries(headings, "report_id"),
        previous=last_non_null(col("heading"), include_row=False),
    )
    heading_change = F.abs(
        pmod(col("heading") - col("previous") + 180, lit(360.0)) - 180
    )
    turn_angle = when(heading_change > min_turn_deg, heading_change)
    return legs.groupBy("track_id").agg(
        count(heading_change).alias("legs"),
        count(turn_angle).alias("turns"),
        try_divide(count(turn_angle), count(heading_change)).alias("turn_rate"),
        avg(turn_angle).alias("mean_turn_deg"),
        F.max(turn_angle).alias("sharpest_turn_deg"),
    )


def track_kinematics(detections: DataFrame) -> DataFrame:
    """Compute elapsed time, distance, speed and heading between a track's consecutive returns that have a position."""
    located = filter_tracked(detections).dropna(subset=["range_m", "azimuth_deg"])
    positions = filter_timestamped(
        with_position(located).select("detection_id", "track_id", "ts", "x_m", "y_m")
    )
    order = SlicedOrder.sampled(positions, ["track_id"], ["ts", "detection_id"])
    lagged = order.scan(
        positions,
        previous=last_non_null(
            struct("detection_id", "ts", "x_m", "y_m"), include_row=False
        ),
    )
    dx = col("x_m") - col("previous.x_m")
    dy = col("y_m") - col("previous.y_m")
    elapsed = seconds_between(col("previous.ts"), col("ts"))
    distance = hypot(dx, dy)
    return lagged.filter(col("previous").isNotNull()).select(
        "detection_id",
        "track_id",
        col("previous.detection_id").alias("previous_id"),
        elapsed.alias("elapsed_s"),
        distance.alias("distance_m"),
        try_divide(distance, elapsed).alias("speed_ms"),
        when(distance >= MIN_MOVE_M, bearing(dx, dy)).alias("heading_deg"),
    )
