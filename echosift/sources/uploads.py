"""Read and parse CSV uploads: files of any size in a directory, or small files in the ``body`` column of a table.

Each file has its own header, which rules out Spark's CSV reader because it applies one header to all files.
"""

import posixpath
from fnmatch import fnmatchcase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    format_string,
    get,
    greatest,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from echosift.functions.numbers import finite_or_null
from echosift.functions.times import instant_in_utc, parse_iso
from echosift.operators.cleaning import names_where
from echosift.operators.layout import alias_columns, with_column_computed_once
from echosift.operators.skew import group_join
from echosift.schema import EXCHANGE_COLUMN_NAMES, MEASUREMENTS
from echosift.session import materialize_as_table
from echosift.sources import csv_records
from echosift.sources.files import list_files

LINES_PER_BLOCK = 1000
DEFAULT_TRACK_FORMAT = "BATCH_%04d"
RECORD_COLUMNS = ("upload_id", "row_index", "track_id", *MEASUREMENTS, "ts")
# Reasons for rejecting a record, in priority order. The first match is reported.
REJECTION_REASONS = ("absent_column", "too_few_fields", "too_many_fields", "bad_value")

_CSV_FILE_GLOB = "[!._]*.[cC][sS][vV]"
_FILE_COLUMNS = ("upload_id", "file_name", "uploaded_at")
# Header metadata needed to parse a record. Its size is fixed regardless of the header's width.
_HEADER_LAYOUT_COLUMNS = (
    "header_width",
    *(f"{name}_place" for name in EXCHANGE_COLUMN_NAMES),
)
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*),'
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


class Uploads(NamedTuple):
    """Uploaded files (one row each) and their data records. Both DataFrames include the header layout columns."""

    files: DataFrame
    records: DataFrame


def read_upload_files(
    spark: SparkSession, path: str, multi_line: bool = False
) -> Uploads:
    """Read each file at ``path`` as an upload, identified by a hash of its path. Large files are split across tasks.

    A file is ``skipped`` if its name does not end in ``.csv`` (case-insensitive), or starts with a dot or an
    underscore, which Spark treats as hidden. With ``multi_line``, quoted fields may contain line breaks.
    """
    csv_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", _CSV_FILE_GLOB)
        .load(path)
        .filter("length > 0")
    )
    readable_files = csv_files.select(
        "_metadata.file_path",
        "path",
        instant_in_utc(col("modificationTime")),
        lit(False),
    )
    skipped_or_empty_files = [
        (file.path, file.path, file.modified_at, not is_readable)
        for file in list_files(spark, path)
        if not (
            is_readable := fnmatchcase(posixpath.basename(file.path), _CSV_FILE_GLOB)
        )
        or not file.size
    ]
    schema = "location string, file_name string, uploaded_at timestamp_ntz, is_skipped boolean"
    files = (
        spark.createDataFrame(skipped_or_empty_files, schema)
        .coalesce(1)
        .union(readable_files)
    )
    files = files.withColumn("upload_id", csv_records.upload_id(col("location"))).drop(
        "location"
    )
    return _uploads_from_lines(
        files, csv_records.read_file_lines(spark, path, _CSV_FILE_GLOB), multi_line
    )


def uploads_from_table(df: DataFrame, multi_line: bool = False) -> Uploads:
    """Read uploads from a table with ``upload_id``, ``file_name``, ``uploaded_at`` and ``body``, skipping null bodies.

    Without ``multi_line``, the header and row indexes come directly from each body, so no join is needed.
    Lines are still repartitioned in blocks before parsing.
    """
    df = df.select(*_FILE_COLUMNS, "body", col("body").isNull().alias("is_skipped"))
    if multi_line:
        return _uploads_from_lines(
            df.drop("body"), csv_records.split_body_lines(df), multi_line
        )
    text = replace(
        csv_records.strip_byte_order_mark(col("body")), lit("\r\n"), lit("\n")
    )
    bodies = _with_header_layout(
        with_column_computed_once(df, "lines", array_remove(split(text, "\n"), "")),
        get("lines", 0),
    )
    bodies = bodies.withColumn(
        "record_count", greatest(size("lines") - 1, lit(0)).cast("bigint")
    )
    first_index = explode(sequence(lit(0), size("lines") - 2, lit(LINES_PER_BLOCK)))
    block = F.slice("lines", col("first_index") + 2, LINES_PER_BLOCK).alias("block")
    blocks = bodies.filter("record_count > 0").withColumn("first_index", first_index)
    blocks = blocks.select(
        "upload_id", "uploaded_at", *_HEADER_LAYOUT_COLUMNS, "first_index", block
    )
    lines = blocks.repartition("upload_id", "first_index").select(
        "*", posexplode("block").alias("offset", "text")
    )
    records = lines.withColumn(
        "row_index", (col("first_index") + col("offset")).cast("bigint")
    )
    return Uploads(
        bodies.drop("body", "lines"), records.drop("block", "first_index", "offset")
    )


def parse_uploads(uploads: Uploads) -> DataFrame:
    """Return one normalized row per record for files with all six measurement columns. ``row_index`` is zero-based.

    Without a ``TrackID`` column, each record gets its own track. Without a ``Timestamp`` column, the upload time is
    used. Missing, empty or unparseable fields become null.
    """
    return _with_parsed_values(
        uploads.records.filter(size(_missing_columns()) == 0)
    ).select(*RECORD_COLUMNS)


def validate_records(uploads: Uploads) -> DataFrame:
    """Parse the records of all files as in `parse_uploads`, adding each record's ``label`` and rejection reason.

    ``reason`` is one of `REJECTION_REASONS`, or null for a valid record. A bad value is a measurement or timestamp that
    is present but unparseable; ``bad_columns`` lists those columns in header order. Requires line numbers, which are
    available for uploads read from files or with ``multi_line``.
    """
    parsed_columns = {**{name: name for name in MEASUREMENTS}, "ts_iso": "ts"}
    is_bad = {
        name: col(f"{name}_cell").isNotNull() & col(parsed).isNull()
        for name, parsed in parsed_columns.items()
    }
    flags = [
        struct(
            col(f"{name}_place").alias("place"),
            when(bad, EXCHANGE_COLUMN_NAMES[name]).otherwise("").alias("name"),
        )
        for name, bad in is_bad.items()
    ]
    field_count_diff = size("fields") - col("header_width")
    conditions = (
        size(_missing_columns()) > 0,
        field_count_diff < 0,
        field_count_diff > 0,
        greatest(*is_bad.values()),
    )
    reason = coalesce(
        *(
            when(condition, name)
            for condition, name in zip(conditions, REJECTION_REASONS, strict=True)
        )
    )
    bad_columns = array_remove(sort_array(array(*flags))["name"], "")
    validated = _with_parsed_values(uploads.records).withColumn("reason", reason)
    return validated.select(
        *RECORD_COLUMNS,
        col("label_cell").alias("label"),
        "line_number",
        when(col("reason").isNotNull(), col("text")).alias("raw_text"),
        "reason",
        when(col("reason") == REJECTION_REASONS[-1], bad_columns)
        .otherwise(array())
        .alias("bad_columns"),
    )


def get_upload_status(uploads: Uploads) -> DataFrame:
    """Return each file's status (``accepted``, ``rejected``, ``empty`` or ``skipped``) and record count."""
    missing_columns = _missing_columns()
    status = (
        when(col("is_skipped"), "skipped")
        .when(col("header_width") == 0, "empty")
        .when(size(missing_columns) > 0, "rejected")
        .otherwise("accepted")
    )
    return uploads.files.select(
        "upload_id",
        "file_name",
        status.alias("status"),
        missing_columns.alias("absent_columns"),
        _has_column("track_id").alias("has_track_id"),
        _has_column("ts_iso").alias("has_timestamp"),
        "record_count",
    )


def audit_uploads(uploads: Uploads) -> DataFrame:
    """Return each file's status and, for accepted files, the number of records with a missing measurement."""
    is_incomplete = sum(col(name).isNull().cast("int") for name in MEASUREMENTS) > 0
    counts = (
        parse_uploads(uploads)
        .groupBy("upload_id")
        .agg(count_if(is_incomplete).alias("incomplete_records"))
    )
    incomplete_count = when(
        col("status") == "accepted", coalesce("incomplete_records", lit(0))
    )
    return (
        get_upload_status(uploads)
        .join(counts, "upload_id", "left")
        .withColumn("incomplete_records", incomplete_count)
    )


def _uploads_from_lines(
    files: DataFrame, lines: DataFrame, multi_line: bool
) -> Uploads:
    records = csv_records.assemble_records(lines, multi_line)
    is_header = col("row_index") == csv_records.HEADER_INDEX
    headers = records.filter(is_header).select("upload_id", "text")
    counts = (
        records.filter(~is_header)
        .groupBy("upload_id")
        .agg(count("*").alias("record_count"))
    )
    file_metadata = (
        files.join(headers, "upload_id", "left")
        .join(counts, "upload_id", "left")
        .fillna(0, "record_count")
    )
    file_metadata = materialize_as_table(
        _with_header_layout(file_metadata, col("text")).drop("text")
    )
    layouts = file_metadata.select("upload_id", "uploaded_at", *_HEADER_LAYOUT_COLUMNS)
    return Uploads(
        file_metadata,
        group_join(records.filter(~is_header), layouts, ["upload_id"], "inner"),
    )


def _with_header_layout(files: DataFrame, header: Column) -> DataFrame:
    """Add the header's field count and the zero-based index of each known column's first occurrence (-1 if missing)."""
    names = coalesce(transform(_fields(header), _unquote), array())
    positions = (
        (array_position("names", name) - 1).cast("int")
        for name in EXCHANGE_COLUMN_NAMES.values()
    )
    layout = dict(zip(_HEADER_LAYOUT_COLUMNS, [size("names"), *positions], strict=True))
    return (
        with_column_computed_once(files, "names", names)
        .withColumns(layout)
        .drop("names")
    )


def _with_parsed_values(records: DataFrame) -> DataFrame:
    """Add the ``fields`` array, the raw text of each known column (null if missing or empty) and the parsed values."""
    cells = {
        f"{name}_cell": nullif(_unquote(get("fields", col(f"{name}_place"))), lit(""))
        for name in EXCHANGE_COLUMN_NAMES
    }
    default_track = format_string(DEFAULT_TRACK_FORMAT, "row_index")
    values = {
        "track_id": when(_has_column("track_id"), col("track_id_cell")).otherwise(
            default_track
        ),
        **{name: _parse_number(col(f"{name}_cell")) for name in MEASUREMENTS},
        "ts": when(_has_column("ts_iso"), parse_iso(col("ts_iso_cell"))).otherwise(
            col("uploaded_at")
        ),
    }
    return (
        with_column_computed_once(records, "fields", _fields(col("text")))
        .withColumns(cells)
        .select("*", *alias_columns(values))
    )


def _has_column(column: str) -> Column:
    return col(f"{column}_place") >= 0


def _missing_columns() -> Column:
    return names_where(
        {EXCHANGE_COLUMN_NAMES[name]: ~_has_column(name) for name in MEASUREMENTS}
    )


def _fields(line: Column) -> Column:
    quote_aware_split = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), quote_aware_split).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def _parse_number(text: Column) -> Column:
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))
