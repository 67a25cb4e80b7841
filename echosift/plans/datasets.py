"""Query plans for ingesting, validating and publishing detections."""

from pyspark.sql import DataFrame, SparkSession

from echosift.functions.labels import has_label
from echosift.jobs import publishing
from echosift.jobs.importing import import_uploads
from echosift.jobs.profile_store import ProfileStore
from echosift.operators import cleaning
from echosift.plans import sql
from echosift.schema import (
    ENVIRONMENT_SETTINGS,
    EXCHANGE_COLUMN_NAMES,
    MEASUREMENTS,
    RADAR_SETTINGS,
    TARGET,
)
from echosift.session import new_scratch_path
from echosift.sources import uploads
from echosift.sources.datasets import read_dataset, write_dataset
from echosift.sources.tables import read_detections, read_table


def ingest_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived detections, with missing numeric values as null and event time parsed to a UTC timestamp."""
    return read_detections(spark, data_dir)


INGEST_DETECTIONS_SQL = f"SELECT * FROM {sql.DETECTIONS}"


def filter_label(spark: SparkSession, data_dir: str, label: str = TARGET) -> DataFrame:
    """Return the raw detections that exactly match `label`, which defaults to targets (vessels)."""
    return read_table(spark, data_dir, "detections").filter(has_label(label))


FILTER_LABEL_SQL = "SELECT * FROM detections WHERE label = 'target'"


def validate_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag out-of-range and missing measurements for each detection."""
    flagged_df = cleaning.validate_bounds(read_detections(spark, data_dir))
    return flagged_df.select("detection_id", "violations", "missing_values", "is_valid")


VALIDATE_BOUNDS_SQL = f"""
    SELECT *, len(violations) + len(missing_values) = 0 AS is_valid
    FROM (SELECT detection_id, {sql.BOUND_FLAGS} FROM {sql.DETECTIONS})"""


def union_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union archived detections with all live feed records, without deduplicating."""
    tables = {
        "archive": read_table(spark, data_dir, "detections"),
        "live": read_table(spark, data_dir, "live_returns"),
    }
    return cleaning.union_by_origin(tables).select(
        "origin",
        "detection_id",
        "message_id",
        "received_at",
        "run_id",
        "track_id",
        *MEASUREMENTS,
        "ts_iso",
        "label",
    )


UNION_DETECTIONS_SQL = f"""
    SELECT origin, detection_id, message_id, received_at, run_id, track_id, {sql.MEASUREMENT_COLUMNS}, ts_iso, label
    FROM (
        SELECT 'archive' AS origin, * FROM detections
        UNION ALL BY NAME SELECT 'live' AS origin, * FROM live_returns)"""


def parse_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed records from the CSV uploads that contain all six measurement columns."""
    return uploads.parse_uploads(
        uploads.uploads_from_table(read_table(spark, data_dir, "csv_uploads"))
    )


def _cell(column: str) -> str:
    return f"fields[list_position(header, '{EXCHANGE_COLUMN_NAMES[column]}')]"


def _parse_number_sql(column: str) -> str:
    is_decimal = rf"regexp_full_match({_cell(column)}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    return f"CASE WHEN {is_decimal} THEN {sql.finite(f'try_cast(trim({_cell(column)}) AS DOUBLE)')} END"


_REQUIRED_HEADER = (
    "['Range_m', 'Azimuth_deg', 'Elevation_deg', 'Doppler_ms', 'RCS_dBsm', 'SNR_dB']"
)
_LINE_FIELDS = r"""list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), ''))"""
_UPLOAD_TEXT = r"regexp_replace(body, '^\x{FEFF}', '')"
_UPLOAD_LINES = rf"""(
    SELECT upload_id, line_number, {_LINE_FIELDS} AS fields
    FROM (
        SELECT upload_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
        FROM (
            SELECT upload_id, list_filter(
                regexp_split_to_array({_UPLOAD_TEXT}, '\r?\n'), lambda line: line <> '') AS lines
            FROM csv_uploads)))"""
_UPLOAD_HEADERS = (
    f"(SELECT upload_id, fields AS header FROM {_UPLOAD_LINES} WHERE line_number = 1)"
)

PARSE_CSV_UPLOADS_SQL = f"""
    SELECT upload_id, line_number - 2 AS row_index,
        if(list_contains(header, 'TrackID'), {_cell("track_id")}, printf('BATCH_%04d', line_number - 2)) AS track_id,
        {", ".join(f"{_parse_number_sql(name)} AS {name}" for name in MEASUREMENTS)},
        if(list_contains(header, 'Timestamp'), {sql.parse_timestamp(_cell("ts_iso"))}, uploaded_at) AS ts
    FROM {_UPLOAD_LINES} JOIN {_UPLOAD_HEADERS} USING (upload_id) JOIN csv_uploads USING (upload_id)
    WHERE line_number > 1 AND list_has_all(header, {_REQUIRED_HEADER})"""


def audit_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CSV upload can be scored, along with its data quality issues."""
    return uploads.audit_uploads(
        uploads.uploads_from_table(read_table(spark, data_dir, "csv_uploads"))
    ).drop("file_name")


AUDIT_CSV_UPLOADS_SQL = f"""
    WITH files AS (
        SELECT upload_id, coalesce(header, []) AS header,
            CASE WHEN header IS NULL THEN 'empty' WHEN list_has_all(header, {_REQUIRED_HEADER}) THEN 'accepted'
                 ELSE 'rejected' END AS status
        FROM csv_uploads LEFT JOIN {_UPLOAD_HEADERS} USING (upload_id)),
    sizes AS (SELECT upload_id, count(*) - 1 AS records FROM {_UPLOAD_LINES} GROUP BY upload_id),
    gaps AS (
        SELECT upload_id, count(*) AS incomplete FROM ({PARSE_CSV_UPLOADS_SQL})
        WHERE {sql.format_each("{0} IS NULL", separator=" OR ")} GROUP BY upload_id)
    SELECT upload_id, status,
        list_filter({_REQUIRED_HEADER}, lambda name: NOT list_contains(header, name)) AS absent_columns,
        list_contains(header, 'TrackID') AS has_track_id, list_contains(header, 'Timestamp') AS has_timestamp,
        coalesce(records, 0) AS record_count,
        CASE WHEN status = 'accepted' THEN coalesce(incomplete, 0) END AS incomplete_records
    FROM files LEFT JOIN sizes USING (upload_id) LEFT JOIN gaps USING (upload_id)"""


def import_csv_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import CSV uploads into one dataset and return the rejected records with their locations and reasons."""
    csv_uploads = uploads.uploads_from_table(
        read_table(spark, data_dir, "csv_uploads"), multi_line=True
    )
    return import_uploads(csv_uploads, new_scratch_path(spark, "import"))


def _invalid_cell_position_sql(column: str, value: str) -> str:
    position = f"list_position(header, '{EXCHANGE_COLUMN_NAMES[column]}')"
    return f"CASE WHEN {_cell(column)} IS NOT NULL AND ({value}) IS NULL THEN {position} END"


IMPORT_CSV_DATASET_SQL = rf"""
    WITH lines AS (
        SELECT upload_id, unnest(parts) AS part, generate_subscripts(parts, 1) AS number
        FROM (SELECT upload_id, string_split({_UPLOAD_TEXT} || chr(13), chr(10)) AS parts FROM csv_uploads)),
    quoted AS (
        SELECT *, (sum(quotes) OVER (PARTITION BY upload_id ORDER BY number) - quotes) % 2 = 0 AS begins
        FROM (SELECT *, length(part) - length(replace(part, '"', '')) AS quotes FROM lines)),
    joined AS (
        SELECT upload_id, line_number, regexp_replace(string_agg(part, chr(10) ORDER BY number), '\r$', '') AS line
        FROM (
            SELECT *, max(number) FILTER (begins) OVER (PARTITION BY upload_id ORDER BY number) AS line_number
            FROM quoted)
        GROUP BY upload_id, line_number),
    records AS (
        SELECT *, row_number() OVER in_file - 2 AS row_index, first(fields) OVER in_file AS header
        FROM (SELECT *, {_LINE_FIELDS} AS fields FROM joined WHERE line <> '')
        WINDOW in_file AS (PARTITION BY upload_id ORDER BY line_number)),
    judged AS (
        SELECT *, list_sort(list_distinct([
            {", ".join(_invalid_cell_position_sql(name, _parse_number_sql(name)) for name in MEASUREMENTS)},
            {_invalid_cell_position_sql("ts_iso", sql.parse_timestamp(_cell("ts_iso")))}])) AS bad_places
        FROM records WHERE row_index >= 0)
    SELECT upload_id, row_index, line_number, line AS raw_text,
        CASE WHEN NOT list_has_all(header, {_REQUIRED_HEADER}) THEN 'absent_column'
             WHEN len(fields) < len(header) THEN 'too_few_fields' WHEN len(fields) > len(header) THEN 'too_many_fields'
             WHEN len(bad_places) > 0 THEN 'bad_value' END AS reason,
        if(reason = 'bad_value', list_select(header, bad_places), []) AS bad_columns
    FROM judged WHERE reason IS NOT NULL"""


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export detections to CSV with normalised timestamps and read the export back."""
    path = f"{new_scratch_path(spark, 'export')}/detections.csv"
    write_dataset(read_table(spark, data_dir, "detections"), path)
    return read_dataset(spark, path)


EXPORT_CSV_SQL = f"""
    SELECT detection_id, run_id, nullif(track_id, '') AS track_id, {sql.MEASUREMENT_COLUMNS},
        replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '') AS ts_iso, nullif(label, '') AS label
    FROM {sql.DETECTIONS}"""


def export_parquet_codecs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write detections with each Parquet compression codec, verify a lossless round trip and compare sizes."""
    return publishing.compare_codecs(
        read_table(spark, data_dir, "detections"), new_scratch_path(spark, "codecs")
    )


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all detections, including unlabelled ones, by event time and add a zero-based position."""
    return publishing.in_time_order(read_detections(spark, data_dir))


_IN_TIME_ORDER = """
    detection_id, row_number() OVER (ORDER BY ts NULLS LAST, detection_id) - 1 AS position, * EXCLUDE (detection_id)"""
SORT_BY_TIME_SQL = f"SELECT {_IN_TIME_ORDER} FROM {sql.DETECTIONS}"


def publish_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write labelled detections in event time order with a manifest and return the written rows."""
    runs_df = read_table(spark, data_dir, "capture_runs")
    return publishing.publish_dataset(
        read_detections(spark, data_dir), runs_df, new_scratch_path(spark, "dataset")
    )


PUBLISH_DATASET_SQL = f"SELECT {_IN_TIME_ORDER} FROM {sql.LABELLED}"


def publish_sea_state_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one dataset and manifest per sea state and return each dataset's statistics."""
    runs_df = read_table(spark, data_dir, "capture_runs")
    return publishing.publish_sea_states(
        read_detections(spark, data_dir), runs_df, new_scratch_path(spark, "sea-states")
    )


PUBLISH_SEA_STATE_DATASETS_SQL = f"""
    SELECT sea_state, {sql.DATASET_STATISTICS}
    FROM {sql.DETECTIONS} LEFT JOIN {sql.SEA_STATES} USING (run_id) GROUP BY sea_state"""


def publish_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train, validation and test splits and return their row counts and class proportions."""
    return publishing.publish_splits(
        read_table(spark, data_dir, "detections"), new_scratch_path(spark, "splits")
    )


PUBLISH_SPLITS_SQL = """
    WITH classes AS (
        SELECT label, count(detection_id) AS n
        FROM (VALUES ('clutter'), ('target')) AS names(label) LEFT JOIN detections USING (label) GROUP BY label),
    cuts AS (SELECT label, n, (70 * n + 50) // 100 AS first_cut, (85 * n + 50) // 100 AS second_cut FROM classes),
    cells AS (
        SELECT label, unnest(['train', 'val', 'test']) AS split,
            unnest([first_cut, second_cut - first_cut, n - second_cut]) AS n
        FROM cuts),
    totals AS (
        SELECT coalesce(split, 'all') AS split, coalesce(label, 'all') AS label, sum(n)::BIGINT AS row_count
        FROM cells GROUP BY CUBE (split, label))
    SELECT *, row_count / nullif(max(row_count) OVER (PARTITION BY split), 0) AS share_of_split,
        row_count / nullif(max(row_count) OVER (), 0) AS share_of_total
    FROM totals"""


def run_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a nested JSON manifest for each capture run and read the manifests back."""
    path = new_scratch_path(spark, "run-manifests")
    publishing.write_run_manifests(
        read_detections(spark, data_dir),
        read_table(spark, data_dir, "capture_runs"),
        path,
    )
    return publishing.read_run_manifests(spark, path)


RUN_MANIFESTS_SQL = f"""
    WITH stats AS (
        SELECT run_id, {sql.DATASET_STATISTICS}
        FROM capture_runs LEFT JOIN {sql.DETECTIONS} USING (run_id) GROUP BY run_id)
    SELECT run_id, {sql.format_each("radar_config.{0}", RADAR_SETTINGS)},
        {sql.format_each("environment_config.{0}", ENVIRONMENT_SETTINGS)}, stats.* EXCLUDE (run_id)
    FROM capture_runs JOIN stats USING (run_id)"""


def upsert_track_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored table of track profiles from the archive load by load, and return it."""
    store = ProfileStore(spark, new_scratch_path(spark, "track-profiles"))
    store.backfill(read_table(spark, data_dir, "detections"))
    return store.profiles()


UPSERT_TRACK_PROFILES_SQL = f"""
    SELECT track_id, {sql.TRACK_STATISTICS}, min(ts) AS first_ts, max(ts) AS last_ts
    FROM {sql.DETECTIONS} WHERE track_id IS NOT NULL GROUP BY track_id"""
