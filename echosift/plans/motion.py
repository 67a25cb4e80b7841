"""Query plans for track positions, kinematics and continuity."""

from pyspark.sql import DataFrame, SparkSession

from echosift.operators import linking, motion, segments
from echosift.plans import sql
from echosift.sources.tables import read_detections, read_live_messages, read_table

_POSITION_COLUMNS = (
    "report_id",
    "track_id",
    "step",
    "x_m",
    "y_m",
    "range_m",
    "azimuth_deg",
)


def _read_reports_and_starts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "motion_reports"), motion.initial_track_states(
        read_table(spark, data_dir, "track_starts")
    )


def polar_cartesian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each detection to Cartesian coordinates and back to normalised range and bearing."""
    range_m, azimuth_deg = motion.polar_position()
    return motion.with_position(read_detections(spark, data_dir)).select(
        "detection_id",
        "x_m",
        "y_m",
        range_m.alias("back_range_m"),
        azimuth_deg.alias("back_azimuth_deg"),
    )


POLAR_CARTESIAN_SQL = f"""
    SELECT *, sqrt(x_m * x_m + y_m * y_m) AS back_range_m, {sql.bearing("x_m", "y_m")} AS back_azimuth_deg
    FROM (SELECT detection_id, {sql.CARTESIAN_COORDINATES} FROM {sql.DETECTIONS})"""


def dead_reckon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vessel's position after every speed and heading report, from its registered start position."""
    return motion.dead_reckon(*_read_reports_and_starts(spark, data_dir)).select(
        *_POSITION_COLUMNS
    )


RECKONED_POSITIONS = f"""(
    WITH moves AS (
        SELECT DISTINCT report_id, track_id, reported_at, {sql.finite("speed_ms")} AS speed,
            radians({sql.finite("heading_deg")}) AS heading, coalesce({sql.finite("dt_s")}, 5) AS dt
        FROM motion_reports),
    plane AS (
        SELECT moves.*, row_number() OVER so_far AS step,
            start_range_m * cos(radians(start_azimuth_deg))
                + sum(coalesce(speed * dt * cos(heading), 0)) OVER so_far AS x_m,
            start_range_m * sin(radians(start_azimuth_deg))
                + sum(coalesce(speed * dt * sin(heading), 0)) OVER so_far AS y_m
        FROM moves JOIN track_starts USING (track_id) WHERE isfinite(start_range_m) AND isfinite(start_azimuth_deg)
        WINDOW so_far AS (PARTITION BY track_id ORDER BY reported_at, report_id)),
    polar AS (SELECT *, sqrt(x_m * x_m + y_m * y_m) AS range_m, {sql.bearing("x_m", "y_m")} AS azimuth_deg FROM plane)
    SELECT *, speed * cos(heading - radians(azimuth_deg)) AS expected_doppler_ms,
        max(range_m) OVER (PARTITION BY track_id ORDER BY step) <= 50000 AS covered
    FROM polar)"""
DEAD_RECKON_SQL = f"SELECT {', '.join(_POSITION_COLUMNS)} FROM {RECKONED_POSITIONS}"


def coverage_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's dead-reckoned positions until it first leaves the radar's 50 km coverage."""
    return motion.coverage_cutoff(*_read_reports_and_starts(spark, data_dir)).select(
        *_POSITION_COLUMNS
    )


COVERAGE_CUTOFF_SQL = f"{DEAD_RECKON_SQL} WHERE covered"


def radial_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected Doppler velocity for each motion report."""
    positions = motion.dead_reckon(*_read_reports_and_starts(spark, data_dir))
    return motion.with_expected_doppler(positions).select(
        "report_id", "track_id", "azimuth_deg", "expected_doppler_ms"
    )


RADIAL_VELOCITY_SQL = f"SELECT report_id, track_id, azimuth_deg, expected_doppler_ms FROM {RECKONED_POSITIONS}"


def motion_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detection's position and Doppler residuals against its vessel's latest report as of that time."""
    positions = motion.dead_reckon(*_read_reports_and_starts(spark, data_dir))
    return motion.motion_residuals(read_detections(spark, data_dir), positions)


MOTION_RESIDUALS_SQL = f"""
    WITH seen AS (
        SELECT detection_id, track_id, ts, doppler_ms, {sql.CARTESIAN_COORDINATES} FROM {sql.DETECTIONS} WHERE ts IS NOT NULL),
    said AS (
        SELECT * FROM {RECKONED_POSITIONS} QUALIFY report_id = max(report_id) OVER (PARTITION BY track_id, reported_at))
    SELECT detection_id, seen.track_id, report_id, {sql.seconds_between("reported_at", "ts")} AS age_s,
        sqrt(pow(seen.x_m - said.x_m, 2) + pow(seen.y_m - said.y_m, 2)) AS position_error_m,
        doppler_ms - expected_doppler_ms AS doppler_error_ms
    FROM seen ASOF JOIN said ON seen.track_id = said.track_id AND ts >= reported_at"""


def course_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the frequency and magnitude of each vessel's course changes from its motion reports."""
    return motion.course_changes(read_table(spark, data_dir, "motion_reports"))


COURSE_CHANGES_SQL = """
    WITH swings AS (
        SELECT track_id,
            (heading_deg - lag(heading_deg) OVER (PARTITION BY track_id ORDER BY reported_at, report_id) + 180) % 360
                AS s
        FROM (SELECT DISTINCT * FROM motion_reports) WHERE isfinite(heading_deg)),
    changes AS (SELECT track_id, abs(if(s < 0, s + 360, s) - 180) AS c, CASE WHEN c > 5 THEN c END AS turn FROM swings)
    SELECT track_id, count(c) AS legs, count(turn) AS turns, turns / nullif(legs, 0) AS turn_rate,
        avg(turn) AS mean_turn_deg, max(turn) AS sharpest_turn_deg
    FROM changes GROUP BY track_id"""


def track_kinematics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive speed and heading from consecutive detections in each track."""
    return motion.track_kinematics(read_detections(spark, data_dir))


TRACK_KINEMATICS_SQL = f"""
    WITH moves AS (
        SELECT detection_id, track_id, lag(detection_id) OVER track AS previous_id,
            {sql.seconds_between("lag(ts) OVER track", "ts")} AS elapsed_s,
            x_m - lag(x_m) OVER track AS dx, y_m - lag(y_m) OVER track AS dy
        FROM (SELECT *, {sql.CARTESIAN_COORDINATES} FROM {sql.DETECTIONS})
        WHERE track_id IS NOT NULL AND ts IS NOT NULL AND x_m IS NOT NULL
        WINDOW track AS (PARTITION BY track_id ORDER BY ts, detection_id))
    SELECT detection_id, track_id, previous_id, elapsed_s, sqrt(dx * dx + dy * dy) AS distance_m,
        distance_m / nullif(elapsed_s, 0) AS speed_ms,
        CASE WHEN distance_m >= 0.001 THEN {sql.bearing("dx", "dy")} END AS heading_deg
    FROM moves WHERE previous_id IS NOT NULL"""


def track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each track into segments at gaps longer than six radar scans."""
    return segments.track_segments(read_detections(spark, data_dir)).drop(
        "max_rcs_dbsm"
    )


TRACK_SEGMENTS_SQL = f"""
    SELECT track_id, segment, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS row_count,
        max(gap_s) FILTER (gap_s > 30) AS gap_before_s
    FROM {sql.segments(sql.DETECTIONS)} GROUP BY track_id, segment"""


def link_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group live returns that are close in space and time into chains (connected components), ignoring track IDs."""
    return linking.link_returns(read_live_messages(spark, data_dir))


LINK_RETURNS_SQL = f"""
    WITH RECURSIVE points AS (
        SELECT message_id, epoch_us(ts) AS t, {sql.CARTESIAN_COORDINATES} FROM {sql.MESSAGES} WHERE ts IS NOT NULL AND x_m IS NOT NULL),
    links AS (
        SELECT a.message_id AS here, b.message_id AS there
        FROM points AS a JOIN points AS b ON b.t BETWEEN a.t - 10000000 AND a.t + 10000000
        WHERE pow(a.x_m - b.x_m, 2) + pow(a.y_m - b.y_m, 2) <= 150 * 150),
    reached AS (
        SELECT message_id, message_id AS here FROM points
        UNION
        SELECT message_id, there FROM reached JOIN links USING (here))
    SELECT message_id, min(here) AS chain_id, count(*) AS chain_size FROM reached GROUP BY message_id"""


def linked_track_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a track profile for each chain of linked live returns, so track features do not depend on track IDs."""
    return linking.chain_profile(read_live_messages(spark, data_dir))


LINKED_TRACK_PROFILE_SQL = f"""
    SELECT chain_id, {sql.TRACK_STATISTICS}
    FROM ({LINK_RETURNS_SQL}) JOIN {sql.MESSAGES} USING (message_id) GROUP BY chain_id"""
