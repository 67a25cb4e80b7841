"""DuckDB SQL fragments shared by the reference queries.

The queries hard-code their own thresholds and formulas so that tests catch errors in the library's constants.
"""

from collections.abc import Iterable

from echosift.schema import MEASUREMENTS


def format_each(
    template: str, names: Iterable[str] = MEASUREMENTS, separator: str = ", "
) -> str:
    """Format ``template`` with each name as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def finite(value: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_timestamp(text: str) -> str:
    """Build SQL that parses an ISO 8601 string to a UTC timestamp, or null if it is invalid."""
    hh_mm_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    return rf"""
        CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\dT{hh_mm_pattern}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{hh_mm_pattern})')
            AND {text} NOT LIKE '0000%'
        THEN try_cast(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) - to_minutes(
            CASE WHEN {text} LIKE '%Z' THEN 0
            ELSE if({text}[-6] = '-', -1, 1) * (60 * try_cast({text}[-5:-4] AS INT) + try_cast({text}[-2:] AS INT)) END)
        END"""


def bearing(x: str, y: str) -> str:
    """Build SQL for a point's bearing in degrees, normalised to [0, 360)."""
    angle = f"(degrees(atan2({y}, {x})) + 360) % 360"
    return f"CASE WHEN ({x} = 0 AND {y} = 0) OR {angle} > 360 - 1e-10 THEN 0 ELSE {angle} END"


def seconds_between(start: str, end: str) -> str:
    """Build SQL for the elapsed time between two timestamps, in fractional seconds."""
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


def track_statistics(over: str = "") -> str:
    """Build SQL for the 21 track profile columns, as aggregates or, given an ``over`` clause, as window functions."""
    mean_std = f"avg({{0}}) {over} AS track_{{0}}_mean, stddev_samp({{0}}) {over} AS track_{{0}}_std"
    mean_std_min_max = f"{mean_std}, min({{0}}) {over} AS track_{{0}}_min, max({{0}}) {over} AS track_{{0}}_max"
    return f"""
        {format_each(mean_std_min_max, ["range_m"])}, {format_each(mean_std, ["azimuth_deg", "elevation_deg"])},
        {format_each(mean_std_min_max, ["doppler_ms", "rcs_dbsm"])}, {format_each(mean_std, ["snr_db"])},
        count(*) {over} AS track_length,
        (stddev_samp(rcs_dbsm) {over} + stddev_samp(doppler_ms) {over}) / 2 AS track_consistency,
        stddev_samp(doppler_ms) {over} AS track_mobility"""


MEASUREMENT_COLUMNS = format_each("{0}")
_FINITE_MEASUREMENTS = format_each(finite("{0}") + " AS {0}")

DETECTIONS = f"(SELECT detection_id, run_id, track_id, {_FINITE_MEASUREMENTS}, {parse_timestamp('ts_iso')} AS ts, label FROM detections)"
LABELLED = f"(SELECT * FROM {DETECTIONS} WHERE label IN ('target', 'clutter'))"
MESSAGES = f"""(
    SELECT DISTINCT message_id, received_at, track_id, {_FINITE_MEASUREMENTS}, {parse_timestamp("ts_iso")} AS ts FROM live_returns)"""
SEA_STATES = (
    "(SELECT run_id, environment_config.sea_state AS sea_state FROM capture_runs)"
)

RANGE_BIN = """
    CASE WHEN range_m > 30000 THEN 'very_long' WHEN range_m > 15000 THEN 'long'
         WHEN range_m > 5000 THEN 'medium' WHEN range_m > 0 THEN 'short' END"""

CARTESIAN_COORDINATES = "range_m * cos(radians(azimuth_deg)) AS x_m, range_m * sin(radians(azimuth_deg)) AS y_m"

DATASET_STATISTICS = """
    count(detection_id) AS total_detections,
    count(*) FILTER (label = 'clutter') AS clutter_detections,
    count(*) FILTER (label = 'target') AS target_detections,
    count(DISTINCT track_id) AS unique_tracks, min(ts) AS first_ts, max(ts) AS last_ts"""

TRACK_STATISTICS = track_statistics()

BOUND_FLAGS = f"""
    list_filter([
        CASE WHEN range_m NOT BETWEEN 500 AND 50000 THEN 'range_m' END,
        CASE WHEN azimuth_deg NOT BETWEEN 0 AND 360 THEN 'azimuth_deg' END,
        CASE WHEN elevation_deg NOT BETWEEN -10 AND 10 THEN 'elevation_deg' END,
        CASE WHEN doppler_ms NOT BETWEEN -50 AND 50 THEN 'doppler_ms' END,
        CASE WHEN rcs_dbsm NOT BETWEEN -50 AND 60 THEN 'rcs_dbsm' END,
        CASE WHEN snr_db NOT BETWEEN -10 AND 50 THEN 'snr_db' END
    ], lambda name: name IS NOT NULL) AS violations,
    list_filter([{format_each("CASE WHEN {0} IS NULL THEN '{0}' END")}], lambda name: name IS NOT NULL) AS missing_values"""

VALID_SCORES = "(SELECT *, target_probability AS p FROM score_log WHERE target_probability BETWEEN 0 AND 1)"
EVALUABLE_SCORES = (
    f"(SELECT * FROM {VALID_SCORES} WHERE label IN ('target', 'clutter'))"
)

CONFUSION_CELLS = """
    count(*) FILTER (label = 'clutter' AND p <= 0.5) AS tn, count(*) FILTER (label = 'clutter' AND p > 0.5) AS fp,
    count(*) FILTER (label = 'target' AND p <= 0.5) AS fn, count(*) FILTER (label = 'target' AND p > 0.5) AS tp"""

THRESHOLD_METRICS = """
    (tp + tn) / (tn + fp + fn + tp) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""


def segments(relation: str) -> str:
    """Build SQL that adds ``segment`` and the preceding gap ``gap_s``, dropping rows with no track ID or timestamp."""
    return f"""(
        SELECT *, 1 + count(*) FILTER (gap_s > 30) OVER (PARTITION BY track_id ORDER BY ts) AS segment
        FROM (
            SELECT *, {seconds_between("lag(ts) OVER (PARTITION BY track_id ORDER BY ts)", "ts")} AS gap_s
            FROM {relation} WHERE track_id IS NOT NULL AND ts IS NOT NULL))"""
