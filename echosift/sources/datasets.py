"""Read and write detection datasets: CSV if the path ends in ``.csv`` or ``.csv.gz``, otherwise Parquet."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_count
from pyspark.sql.types import TimestampNTZType, TimestampType

from echosift.functions.times import format_iso, instant_in_utc
from echosift.operators.cleaning import normalize_returns, require_measurements
from echosift.operators.ordering import with_deterministic_row_number
from echosift.schema import DETECTION_TYPES, EXCHANGE_COLUMN_NAMES
from echosift.sources.files import (
    OUTPUT_MARKER,
    exists,
    resolve_committed_path,
    replacing,
)

CODECS = ("gzip", "snappy", "lz4", "zstd")
DEFAULT_CODEC = "gzip"

# Escape quotes by doubling them (RFC 4180) and preserve leading and trailing whitespace. If left unset,
# charToEscapeQuoteEscaping would default to NUL, and NUL characters would be dropped from quoted text.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multi-line CSV files are not splittable, so keep each output file small enough for a single task to read.
CSV_ROWS_PER_FILE = 1_000_000


def is_csv(path: str) -> bool:
    """Return whether the path has a plain or gzipped CSV extension."""
    return path.rstrip("/").lower().endswith((".csv", ".csv.gz"))


def read_dataset(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read detections, casting columns by name to their declared types. Only the six measurements are required.

    Exchange column names such as ``TrackID`` and ``Timestamp`` are accepted, and values that cannot be cast become
    null. If the ``detection_id`` column is missing, rows are numbered by time and content, so IDs are deterministic
    regardless of file layout or partitioning.

    By default each CSV line is one record, whatever its line ending, so an unbalanced quote corrupts only that line.
    Fields may contain line breaks in this library's own exports, or when ``multi_line`` is set. Each file is then read
    by a single task and must use consistent line endings. With ``multi_line``, an unclosed quote raises ``ValueError``.

    If a job was killed while overwriting the dataset, the previous version is read.
    """
    path = resolve_committed_path(spark, path)
    if not is_csv(path):
        return _apply_schema(spark.read.parquet(path))
    if multi_line:
        _require_closed_quotes(spark, path)
    return _apply_schema(
        _read_csv(spark, path, multi_line or exists(spark, f"{path}/{OUTPUT_MARKER}"))
    )


def write_dataset(
    detections: DataFrame, path: str, compression: str = DEFAULT_CODEC
) -> None:
    """Write detections in their current order, overwriting any previous output.

    Parquet preserves all values. CSV writes missing numbers as empty fields and timestamps in UTC, and is compressed
    only if the path ends in ``.gz``.
    """
    with storing(detections, path, compression):
        pass


@contextmanager
def storing(
    detections: DataFrame, path: str, compression: str = DEFAULT_CODEC
) -> Iterator[tuple[str, Callable[[], DataFrame]]]:
    """Like `write_dataset`, but yield the staging path and a function that reads it back, then commit on exit."""
    spark = detections.sparkSession
    if is_csv(path):
        codec = "gzip" if path.rstrip("/").lower().endswith(".gz") else "none"
        writer = csv_writer(_with_iso_time(normalize_returns(detections))).option(
            "compression", codec
        )
    else:
        writer = parquet_writer(detections, compression)
    with replacing(spark, path) as staging_path:
        writer.save(staging_path)
        yield staging_path, lambda: _apply_schema(
            _read_csv(spark, staging_path, True)
            if is_csv(path)
            else spark.read.parquet(staging_path)
        )


def parquet_writer(df: DataFrame, compression: str = DEFAULT_CODEC) -> DataFrameWriter:
    """Return a Parquet writer. Raise ``ValueError`` if the codec is not bundled with Spark."""
    if compression not in CODECS:
        raise ValueError(
            f"The codec {compression!r} is not available. Choose from {CODECS}; zstd packs tightly."
        )
    return df.write.format("parquet").option("compression", compression)


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for UTF-8 CSV with a header row."""
    return df.write.format("csv").options(
        **CSV_DIALECT, emptyValue="", maxRecordsPerFile=CSV_ROWS_PER_FILE
    )


def _read_csv(spark: SparkSession, path: str, multi_line: bool) -> DataFrame:
    return spark.read.options(**CSV_DIALECT).csv(
        path, multiLine=multi_line, enforceSchema=False
    )


def _require_closed_quotes(spark: SparkSession, path: str) -> None:
    is_unclosed = F.sum(regexp_count("value", lit('"'))) % 2 == 1
    if (
        file := spark.read.text(path)
        .groupBy("_metadata.file_path")
        .agg(is_unclosed.alias("open"))
        .filter("open")
        .first()
    ):
        raise ValueError(f"A quote in {file.file_path} is never closed.")


def _apply_schema(df: DataFrame) -> DataFrame:
    df = df.withColumnsRenamed(
        {
            exchange_name: name
            for name, exchange_name in EXCHANGE_COLUMN_NAMES.items()
            if name not in df.columns
        }
    )
    require_measurements(df)
    source_types = {field.name: field.dataType for field in df.schema}
    casts = {
        name: col(name).try_cast(declared_type)
        for name, declared_type in DETECTION_TYPES.items()
        if name in source_types and source_types[name].simpleString() != declared_type
    }
    if isinstance(source_types.get("ts_iso"), TimestampNTZType):
        casts["ts_iso"] = format_iso(col("ts_iso"))
    elif isinstance(source_types.get("ts_iso"), TimestampType):
        casts["ts_iso"] = format_iso(instant_in_utc(col("ts_iso")))
    detections = df.withColumns(casts)
    if "detection_id" in source_types:
        return detections
    return with_deterministic_row_number(
        detections, "detection_id", ["ts_iso"] if "ts_iso" in source_types else []
    )


def _with_iso_time(detections: DataFrame) -> DataFrame:
    if "ts" not in detections.columns:
        return detections
    return detections.withColumn("ts", format_iso(col("ts"))).withColumnRenamed(
        "ts", "ts_iso"
    )
