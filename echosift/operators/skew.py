"""Skew-aware joins for data in which a hot key, such as a moored ship's track, holds a large share of the rows."""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    floor,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from echosift.session import get_shuffle_partitions

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_HASHES = 4_000_000
SKETCHES_PER_BUCKET = 1000

SLICES_PER_PARTITION = 4
MAX_SLICE_BITS = 15
SAMPLES_PER_SLICE = 8
# Sampling first avoids computing keys for most rows. Tables small enough to be undersampled need no balancing.
SAMPLE_FRACTION = 0.1


def slice_bits(spark: SparkSession, min_bits: int = 1) -> int:
    """Return the bit count for balancing work over ``2 ** bits`` equal slices, a few per shuffle partition."""
    num_slices = SLICES_PER_PARTITION * get_shuffle_partitions(spark)
    return min(max((num_slices - 1).bit_length(), min_bits), MAX_SLICE_BITS)


def sample_for_balancing(keys_df: DataFrame, bits: int) -> DataFrame:
    """Sample at most a few rows for each of ``2 ** bits`` slices, in one pass and without counting first.

    The sample only affects how work is distributed across tasks. Results do not depend on which rows are sampled.
    """
    return (
        keys_df.sample(SAMPLE_FRACTION, seed=0)
        .withColumn("_draw", xxhash64(monotonically_increasing_id()))
        .groupBy(pmod("_draw", lit(SAMPLES_PER_SLICE << bits)).alias("_lot"))
        .agg(
            *(expr(f"min_by(`{name}`, _draw) AS `{name}`") for name in keys_df.columns)
        )
        .drop("_lot")
    )


def hash_isin(columns: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return a predicate that is true when the ``xxhash64`` of the columns is in ``hashes``."""
    hashes_sql = ", ".join(f"{value}L" for value in sorted(hashes))
    columns_sql = ", ".join(f"`{name}`" for name in columns)
    return (
        expr(f"xxhash64({columns_sql}) IN ({hashes_sql})") if hashes_sql else lit(False)
    )


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching keys estimated to fill at least half a slice. At most two keys per slice qualify."""
    return find_hot_keys(df.sample(SAMPLE_FRACTION, seed=0), keys)[0]


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> tuple[Column, list[Row]]:
    """Compute the `is_hot_key` predicate and, in the same pass, ``extra_aggs`` over a bounded number of row buckets."""
    num_buckets = SAMPLES_PER_SLICE << slice_bits(df.sparkSession)
    buckets = (
        df.withColumn("_draw", xxhash64(monotonically_increasing_id()))
        .groupBy(pmod("_draw", lit(num_buckets)))
        .agg(min_by(xxhash64(*keys), "_draw").alias("_key_hash"), *extra_aggs)
        .collect()
    )
    hash_counts = Counter(bucket["_key_hash"] for bucket in buckets)
    return (
        hash_isin(
            keys,
            (
                value
                for value, count in hash_counts.items()
                if 2 * count >= SAMPLES_PER_SLICE
            ),
        ),
        buckets,
    )


def lookup_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a lookup table of any size that has one row per key.

    Hot keys use a broadcast join against only their lookup rows, avoiding a shuffle. Other keys use a shuffle join.
    """
    return _skew_join(
        facts, lookup, [key], lambda left, right: left.join(right, key, how)
    )


def group_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a stored or materialized table with one row per group, using null-safe key equality.

    The table is broadcast if its row count is small enough, and otherwise joined as in `lookup_join`.
    """

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return null_safe_join(left, right, keys, how)

    if lookup.count() <= MAX_BROADCAST_ROWS:
        return join(facts, broadcast(lookup))
    return _skew_join(facts, lookup, keys, join)


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, is_hot: Column
) -> DataFrame:
    """Left join with salted keys. Use instead of `lookup_join` when facts cannot be sampled or read twice (streams).

    Facts that match ``is_hot`` or have a null key are salted across all tasks. Hot lookup rows are replicated per salt.
    """
    num_salts = get_shuffle_partitions(facts.sparkSession)
    salt = when(
        is_hot | col(key).isNull(), pmod(F.hash(*facts.columns), lit(num_salts))
    ).otherwise(0)
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return (
        facts.withColumn("_salt", salt)
        .join(replicated, [key, "_salt"], "left")
        .drop("_salt")
    )


def prefilter(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Drop rows that cannot match ``lookup`` before a join, using a broadcast semi join to avoid a shuffle.

    Only 64-bit hashes of the lookup keys are broadcast. If there are more than `MAX_BROADCAST_HASHES`,
    ``df`` is returned unchanged. In both cases the caller must still perform the actual join.
    """
    if lookup.count() > MAX_BROADCAST_HASHES:
        return df
    key_hashes = broadcast(lookup.select(xxhash64(key).alias("_wanted")))
    return df.join(key_hashes, xxhash64(key) == col("_wanted"), "left_semi")


def sketch_merge_bucket() -> Column:
    """Return the first-stage key of a two-stage merge, so that no single task merges every partition's sketches."""
    return floor(spark_partition_id() / SKETCHES_PER_BUCKET).alias("_lot")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def _skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    join: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    if facts.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"The keys {list(keys)} need the same types on both sides, or equal values would hash apart."
        )
    is_hot = is_hot_key(facts, keys)
    hot_joined = join(facts.filter(is_hot), broadcast(lookup.filter(is_hot)))
    return join(facts.filter(~is_hot), lookup).unionByName(hot_joined)
