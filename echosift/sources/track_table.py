"""Store detections bucketed by track, so track features can be computed repeatedly without a shuffle."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from echosift.operators.cleaning import normalize_returns
from echosift.operators.tracks import TRACK_SALT, salt_hot_tracks
from echosift.session import get_shuffle_partitions
from echosift.sources import files
from echosift.sources.datasets import parquet_writer

_BUCKET_METADATA_FILE = "_buckets.json"
_BUCKET_KEY = ("track_id", TRACK_SALT)


def write_by_track(
    detections: DataFrame,
    path: str,
    buckets: int | None = None,
    compression: str = "zstd",
) -> None:
    """Write normalized detections with one file per bucket. ``buckets`` defaults to the shuffle partition count.

    A typical track is stored in a single bucket. Untracked returns and hot tracks are salted across all buckets to
    avoid skew. Each bucket is read by one task, so choose a count that gives a few hundred megabytes per bucket.
    """
    spark = detections.sparkSession
    buckets = buckets or get_shuffle_partitions(spark)
    salted_df = salt_hot_tracks(normalize_returns(detections)).repartition(
        buckets, *_BUCKET_KEY
    )
    writer = (
        parquet_writer(salted_df, compression)
        .bucketBy(buckets, *_BUCKET_KEY)
        .sortBy(*_BUCKET_KEY)
    )
    with files.replacing(spark, path) as staging_path, _temporary_table_name(
        spark
    ) as table_name:
        writer.option("path", files.qualify_path(spark, staging_path)).saveAsTable(
            table_name
        )
        files.write_json(
            spark,
            f"{staging_path}/{_BUCKET_METADATA_FILE}",
            {"buckets": buckets, "schema": salted_df.schema.jsonValue()},
        )


def read_by_track(spark: SparkSession, path: str) -> DataFrame:
    """Read a bucketed table written by `write_by_track`, from any session.

    Track profiles and feature matrices built from these rows, or a subset, reuse the existing bucketing. They detect
    it by the `TRACK_SALT` column, so drop that column before a union with other rows or before changing track IDs.
    """
    metadata = json.loads(files.read_text(spark, f"{path}/{_BUCKET_METADATA_FILE}"))
    bucket_columns = ", ".join(_BUCKET_KEY)
    schema_ddl = StructType.fromJson(metadata["schema"]).toNullable().toDDL()
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema_ddl}) USING parquet
            CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {metadata["buckets"]:d} BUCKETS LOCATION {{location}}""",
            location=files.qualify_path(spark, path),
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only reads bucketing metadata from the catalog. The table is external, so dropping it keeps the data files.
    """
    table_name = f"echosift_tracks_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
