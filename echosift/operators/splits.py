"""Deterministic splits, folds, samples and shuffles.

Randomness comes from a seeded hash of each row's id, so results are independent of row order and of the cluster.
A split computes a few boundary keys per stratum and assigns rows by comparing against them, avoiding a full shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    log2,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from echosift.functions.labels import has_label, label_for
from echosift.operators.ordering import FINE_BITS, SLICE_COLUMN, SlicedOrder, row_number
from echosift.operators.skew import group_join, lookup_join
from echosift.schema import DEFAULT_SEED, LABELS, TARGET
from echosift.session import materialize

HOLDOUT_RATIOS = {"train": 0.8, "test": 0.2}
TRAIN_VAL_TEST_RATIOS = {"train": 0.7, "val": 0.15, "test": 0.15}
RATIO_TOLERANCE = 1e-6
TOTAL_LABEL = "all"


def check_ratios(ratios: Mapping[str, float]) -> None:
    """Raise ``ValueError`` unless there are at least two ratios, all non-negative and summing to 1."""
    if (
        len(ratios) < 2
        or min(ratios.values()) < 0
        or not abs(sum(ratios.values()) - 1) <= RATIO_TOLERANCE
    ):
        raise ValueError(
            f"A split needs two or more ratios that are not negative and sum to 1, not {dict(ratios)}."
        )


def in_split(*names: str) -> Column:
    """Return a predicate matching rows in any of the named splits."""
    return col("split").isin(*names)


def stratified_split(
    df: DataFrame,
    ratios: Mapping[str, float] = TRAIN_VAL_TEST_RATIOS,
    seed: int = DEFAULT_SEED,
    strata: Sequence[str] = ("label",),
    id_column: str = "detection_id",
    output: str = "split",
) -> DataFrame:
    """Randomly split each stratum, with boundaries at its size times the cumulative ratios, rounded half up.

    Splits into differently named ``output`` columns are independent of one another, so they can be nested.
    """
    hashed = df.withColumn("_chance", _seeded_hash(id_column, seed, output))
    order = SlicedOrder.hashed(
        df.sparkSession, strata, ["_chance", id_column], FINE_BITS
    )
    return _split_by_ratios(hashed, order, ratios, output).drop("_chance")


def time_split(
    detections: DataFrame, ratios: Mapping[str, float] = HOLDOUT_RATIOS
) -> DataFrame:
    """Split conformed detections chronologically, with null timestamps last and ties broken by id."""
    df = detections.withColumns({"_stratum": lit(0), "_undated": col("ts").isNull()})
    order = SlicedOrder.sampled(df, ["_stratum"], ["_undated", "ts", "detection_id"])
    return _split_by_ratios(df, order, ratios, "split").drop("_stratum", "_undated")


def track_grouped_split(
    labelled: DataFrame,
    ratios: Mapping[str, float] = TRAIN_VAL_TEST_RATIOS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split by track, so that no vessel leaks across splits. Adds ``group_label`` and ``split``.

    Tracks are stratified by majority label, with ties resolved to target. Each untracked row is its own group.
    """
    check_ratios(ratios)
    group_key = coalesce(
        concat(lit("track "), "track_id"), concat(lit("row "), "detection_id")
    )
    df = labelled.withColumn("_track", group_key)
    majority_label = label_for(2 * count_if(has_label(TARGET)) >= count("*"))
    groups = materialize(df.groupBy("_track").agg(majority_label.alias("group_label")))
    group_splits = stratified_split(
        groups, ratios, seed, strata=["group_label"], id_column="_track"
    )
    return lookup_join(df, group_splits, "_track").drop("_track")


def stratified_kfold(
    df: DataFrame,
    num_folds: int = 5,
    strata: Sequence[str] = ("label",),
    id_column: str = "detection_id",
) -> DataFrame:
    """Add ``fold`` by dividing each stratum into equal blocks in id order. The first folds take the remainder."""
    if num_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {num_folds}.")

    def get_start_ranks(size: Column) -> list[Column]:
        return [
            i * floor(size / num_folds) + least(size % num_folds, lit(i))
            for i in range(1, num_folds)
        ]

    order = SlicedOrder.sampled(df, strata, [id_column])
    return (
        _with_block(df, order, get_start_ranks)
        .withColumn("fold", col("_block"))
        .drop("_block")
    )


def shuffle_rows(
    df: DataFrame, seed: int = DEFAULT_SEED, id_column: str = "detection_id"
) -> DataFrame:
    """Add ``position``, the row's zero-based index in a random permutation of the whole table."""
    order = SlicedOrder.hashed(df.sparkSession, [], ["_chance", id_column])
    numbered = order.scan(
        df.withColumn("_chance", _seeded_hash(id_column, seed, "shuffle")),
        position=row_number(),
    )
    return numbered.withColumn("position", col("position") - 1).drop(
        "_chance", SLICE_COLUMN
    )


def sample_rows(
    df: DataFrame,
    size: int = 5000,
    seed: int = DEFAULT_SEED,
    id_column: str = "detection_id",
) -> DataFrame:
    """Sample exactly ``size`` rows, or all if there are fewer, with a zero-based index in ``draw``.

    Selects the rows with the smallest hashes. A plain top-k would send ``size`` rows from every input partition to one
    task, so hashes are first counted in log2 buckets, and only the buckets needed to fill the sample are read.
    """
    row_hash = shiftrightunsigned(_seeded_hash(id_column, seed, "sample"), 1)
    bucket = floor(log2(row_hash + 1.0))
    preceding_count = F.sum("count").over(Window.orderBy("magnitude")) - col("count")
    histogram = (
        df.groupBy(bucket.alias("magnitude"))
        .count()
        .withColumn("lower", preceding_count)
    )
    max_bucket = histogram.filter(col("lower") < size).agg(F.max("magnitude")).scalar()
    sampled = (
        df.filter(bucket <= max_bucket)
        .withColumn("_ticket", row_hash)
        .orderBy("_ticket", id_column)
        .limit(size)
    )
    return sampled.withColumn(
        "draw", F.row_number().over(Window.orderBy("_ticket", id_column)) - 1
    ).drop("_ticket")


def split_manifest(
    df: DataFrame, splits: Sequence[str] = tuple(TRAIN_VAL_TEST_RATIOS)
) -> DataFrame:
    """Count labelled rows per split and label, with totals under ``all``. Zero-count combinations are included."""

    def matches(column: str, value: str) -> Column:
        return lit(True) if value == TOTAL_LABEL else col(column) == value

    def count_rows(split: str, label: str) -> Column:
        return count_if(matches("split", split) & matches("label", label))

    cells = [
        struct(
            lit(split).alias("split"),
            lit(label).alias("label"),
            count_rows(split, label).alias("row_count"),
            try_divide(count_rows(split, label), count_rows(split, TOTAL_LABEL)).alias(
                "share_of_split"
            ),
            try_divide(
                count_rows(split, label), count_rows(TOTAL_LABEL, TOTAL_LABEL)
            ).alias("share_of_total"),
        )
        for split in (*splits, TOTAL_LABEL)
        for label in (*LABELS, TOTAL_LABEL)
    ]
    return df.agg(array(*cells).alias("cells")).select(inline("cells"))


def _seeded_hash(id_column: str, seed: int, namespace: str) -> Column:
    return xxhash64(xxhash64(lit(f"{namespace}:{seed}")), id_column)


def _split_by_ratios(
    df: DataFrame, order: SlicedOrder, ratios: Mapping[str, float], output: str
) -> DataFrame:
    check_ratios(ratios)
    cutoffs = list(
        accumulate(round(Decimal(str(ratio)), 12) for ratio in ratios.values())
    )[:-1]
    blocks = _with_block(
        df,
        order,
        lambda size: [F.round(size * lit(cutoff)).cast("bigint") for cutoff in cutoffs],
    )
    return blocks.withColumn(output, lit(list(ratios))[col("_block")]).drop("_block")


def _with_block(
    df: DataFrame, order: SlicedOrder, get_start_ranks: Callable[[Column], list[Column]]
) -> DataFrame:
    """Add ``_block``, the number of start ranks at or below the row's rank within its group."""
    boundaries = materialize(order.keys_at(df, get_start_ranks).drop("size"))
    boundary_columns = [
        name for name in boundaries.columns if name not in order.partition_by
    ]
    sort_key = struct(*order.order_by)
    block_index = sum(
        when(sort_key >= col(name), 1).otherwise(0) for name in boundary_columns
    )
    return (
        group_join(df, boundaries, order.partition_by)
        .withColumn("_block", block_index)
        .drop(*boundary_columns)
    )
