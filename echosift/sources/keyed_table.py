"""Incrementally loaded tables, stored as plain partitioned Parquet that any reader can open."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, pmod, xxhash64

from echosift.operators.skew import prefilter
from echosift.sources import files

BUCKETS_SETTING = "spark.echosift.table.buckets"
REWRITE_SETTING = "spark.echosift.table.loadsPerRewrite"
DEFAULT_BUCKETS = 16
DEFAULT_LOADS_PER_REWRITE = 32
MAX_LISTED_VALUES = 1000


class AppendTable:
    """An append-only table partitioned by ``load=<n>``. Loads are atomic and idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def has_applied(self, load_id: int) -> bool:
        """Return whether the load has already been committed."""
        return files.exists(self.spark, f"{self.path}/load={load_id}")

    def append(self, load_id: int, df: DataFrame) -> None:
        """Append ``df`` as load ``load_id``, unless that load is already committed."""
        if not self.has_applied(load_id):
            with files.appearing(
                self.spark, f"{self.path}/load={load_id}"
            ) as staging_path:
                df.write.parquet(staging_path)

    def read(self) -> DataFrame:
        """Read the rows from all loads."""
        return self.spark.read.parquet(self.path).drop("load")


class KeyedTable:
    """A single-writer, merge-on-read table partitioned by ``since=<n>/load=<n>``. Reads return the latest row per key.

    Each load writes only its changed rows. After `REWRITE_SETTING` loads, the next one compacts the latest rows into a
    new ``since`` partition, and older partitions may be expired. If ``clustered_by`` names a key column, loads are also
    partitioned by its hash ``bucket``. Changes to `BUCKETS_SETTING` take effect at the next compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        clustered_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.clustered_by = clustered_by

    @property
    def last_load(self) -> int | None:
        """The ID of the last committed load."""
        return _get_latest_partition(self.spark, self._folder, "load")

    def has_applied(self, load_id: int) -> bool:
        """Return whether the load has already been committed."""
        last_load_id = self.last_load
        return last_load_id is not None and load_id <= last_load_id

    def read(self) -> DataFrame:
        """Read the latest row for each key. Filters on key columns are pushed down to the scan."""
        return self._latest(self._scan())

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Read a superset of the latest rows whose clustering value appears in ``lookup_df``, for joining with it.

        Only matching buckets are scanned. For a few values, predicate pushdown also skips Parquet pages. For many,
        non-matching rows are still filtered out before the shuffle, provided the hashes are small enough to broadcast.
        """
        stored_df = self._scan()
        hashes_df = lookup_df.select(xxhash64(self.clustered_by).alias("_hash"))
        num_buckets = _get_bucket_count(stored_df)
        hash_values = [row[0] for row in hashes_df.take(MAX_LISTED_VALUES + 1)]
        if len(hash_values) <= MAX_LISTED_VALUES:
            bucket_ids = {value % num_buckets for value in hash_values}
            stored_df = stored_df.filter(col("_hash").isin(hash_values))
        else:
            bucket_ids = hashes_df.agg(
                collect_set(pmod("_hash", lit(num_buckets)))
            ).first()[0]
            stored_df = prefilter(stored_df, lookup_df, self.clustered_by)
        return self._latest(stored_df.filter(col("bucket").isin(*bucket_ids)))

    def upsert(self, load_id: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key, as load ``load_id``. Already committed loads are skipped."""
        if self.has_applied(load_id):
            return
        base_load_id = _get_latest_partition(self.spark, self.path, "since")
        if base_load_id is not None and load_id - base_load_id < self._setting(
            REWRITE_SETTING, DEFAULT_LOADS_PER_REWRITE
        ):
            with files.appearing(
                self.spark, f"{self._folder}/load={load_id}"
            ) as staging_path:
                self._write(
                    df,
                    staging_path,
                    self.clustered_by and _get_bucket_count(self._scan()),
                )
            return
        if base_load_id is not None:
            df = self._latest(
                df.withColumn("load", lit(load_id)).unionByName(
                    self._scan().drop("_hash", "bucket")
                )
            )
        with files.appearing(
            self.spark, f"{self.path}/since={load_id}"
        ) as staging_path:
            self._write(
                df,
                f"{staging_path}/load={load_id}",
                self._setting(BUCKETS_SETTING, DEFAULT_BUCKETS),
            )

    @property
    def _folder(self) -> str:
        return f"{self.path}/since={_get_latest_partition(self.spark, self.path, 'since') or 0}"

    def _setting(self, name: str, default: int) -> int:
        return int(self.spark.conf.get(name, str(default)))

    def _scan(self) -> DataFrame:
        if self.last_load is None:
            raise FileNotFoundError(f"No load has been completed in {self.path}.")
        return self.spark.read.parquet(self._folder)

    def _latest(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("load"))
        )
        return (
            df.withColumn("_age", row_number)
            .filter(col("_age") == 1)
            .drop("_age", "_hash", "load", "bucket")
        )

    def _write(self, df: DataFrame, folder: str, num_buckets: int | None) -> None:
        if not self.clustered_by:
            df.write.parquet(folder)
            return
        hashed_df = df.select(
            "*",
            xxhash64(self.clustered_by).alias(
                "_hash", metadata={"buckets": num_buckets}
            ),
        )
        # The rebalance hint splits a bucket skewed by a hot key across several tasks.
        bucketed_df = hashed_df.withColumn(
            "bucket", pmod("_hash", lit(num_buckets))
        ).hint("rebalance", "bucket")
        bucketed_df.sortWithinPartitions(
            "bucket", "_hash", *self.key
        ).write.partitionBy("bucket").parquet(folder)
        if _get_latest_partition(self.spark, folder, "bucket") is None:
            # An empty load creates no partitions, so write an empty file from which readers can infer the schema.
            hashed_df.limit(0).write.parquet(f"{folder}/bucket=0")


def _get_bucket_count(stored_df: DataFrame) -> int:
    return stored_df.schema["_hash"].metadata["buckets"]


def _get_latest_partition(spark: SparkSession, folder: str, column: str) -> int | None:
    partition_specs = (name.partition("=") for name in files.list_names(spark, folder))
    return max(
        (int(value) for name, _, value in partition_specs if name == column),
        default=None,
    )
