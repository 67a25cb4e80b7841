"""Readers for a station's data directory, where each table is a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from echosift.functions.labels import is_labelled
from echosift.operators.cleaning import normalize_returns, deduplicate_deliveries
from echosift.schema import FEED_TYPES, to_ddl
from echosift.sources.datasets import read_dataset


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without transforming it."""
    return spark.read.parquet(table_path(data_dir, name))


def read_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and normalize the archived detections."""
    return normalize_returns(read_dataset(spark, table_path(data_dir, "detections")))


def labelled_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the normalized detections labelled exactly ``target`` or ``clutter``."""
    return read_detections(spark, data_dir).filter(is_labelled())


def read_live_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a snapshot of the live feed, deduplicated by ``message_id`` and normalized."""
    return normalize_returns(
        deduplicate_deliveries(
            read_table(spark, data_dir, "live_returns"), "message_id"
        )
    )


def read_feed(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source with its declared schema."""
    reader = spark.readStream.schema(to_ddl(FEED_TYPES[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a plain path to a single file, but accepts a glob matching a file or directory.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
