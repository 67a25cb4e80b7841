"""Exact window functions and order statistics over groups too large for one task.

``Window.partitionBy(group)`` sends a whole group to one task. Here rows are first range-partitioned into slices of
roughly equal size, and windows run within each (group, slice). The carry-over from preceding slices comes from a
summary table with one row per slice. Results match a standard window regardless of the slice boundaries.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    greatest,
    isnull,
    last,
    lit,
    max_by,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from echosift.operators.layout import with_column_computed_once
from echosift.operators.skew import (
    sample_for_balancing,
    group_join,
    hash_isin,
    null_safe_join,
    slice_bits,
)
from echosift.session import materialize

SLICE_COLUMN = "_slice"
# Rank lookups shuffle only the slices containing those ranks, so fine slicing helps even on a small cluster.
FINE_BITS = 8

_NUMBERS_PER_RUN = 100_000
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice.

    ``fold`` aggregates ``value`` over ``frame``, and ``combine`` merges a slice's local result with its carry-over.
    An order-dependent fold also needs ``summarize``, which aggregates a whole slice given its sort key.
    """

    value: Column
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    frame: tuple[int, int] = _CUMULATIVE_FRAME
    summarize: Callable[[Column, Column], Column] | None = None


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum of a non-null value, including the current row."""
    return SlicedWindowFunction(
        value, F.sum, lambda local, carry_over: local + coalesce(carry_over, lit(0))
    )


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def group_sum(value: Column) -> SlicedWindowFunction:
    """Return the sum over the row's entire group."""
    return SlicedWindowFunction(
        value,
        F.sum,
        lambda local, carry_over: coalesce(carry_over, local),
        _UNBOUNDED_FRAME,
    )


def running_max(value: Column, include_row: bool = True) -> SlicedWindowFunction:
    """Return the cumulative maximum."""
    return SlicedWindowFunction(
        value, F.max, greatest, _CUMULATIVE_FRAME if include_row else _PRECEDING_FRAME
    )


def last_non_null(value: Column, include_row: bool = True) -> SlicedWindowFunction:
    """Return the most recent non-null value (forward fill)."""
    return SlicedWindowFunction(
        value,
        lambda column: last(column, ignorenulls=True),
        coalesce,
        _CUMULATIVE_FRAME if include_row else _PRECEDING_FRAME,
        lambda column, sort_key: max_by(column, when(column.isNotNull(), sort_key)),
    )


@dataclass(frozen=True)
class SlicedOrder:
    """A per-group sort order (ascending, nulls first) with a function that assigns each row to a slice.

    Slice assignment is a deterministic function of the row, so task retries produce the same result.
    """

    partition_by: tuple[str, ...]
    order_by: tuple[str, ...]
    slice_count: int
    add_slice: Callable[[DataFrame], DataFrame]
    may_span_slices: Column

    @classmethod
    def sampled(
        cls,
        df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        min_bits: int = 1,
    ) -> Self:
        """Slice at boundaries sampled from ``df``, which balances any distribution of group sizes and sort keys.

        The range key starts with the group, so only groups that contain a boundary span multiple slices.
        """
        bits = slice_bits(df.sparkSession, min_bits)
        group_hash = xxhash64(*partition_by) if partition_by else lit(0)
        key_parts = [group_hash.alias("_group"), *order_by]
        keys = df.select(*key_parts)
        boundaries = _pick_slice_boundaries(
            sample_for_balancing(keys, bits), (1 << bits) - 1
        )
        boundaries_schema = f"array<{keys.schema.simpleString()}>"

        def add_slice(table: DataFrame) -> DataFrame:
            table = table.withColumns(
                {
                    "_key": struct(*key_parts).cast(keys.schema.simpleString()),
                    SLICE_COLUMN: lit(0),
                }
            )
            # Binary search, unrolled for whole-stage codegen: each step splits the current slices in half.
            for stride in (1 << bit for bit in range(bits, 0, -1) if boundaries):
                midpoints = from_json(
                    lit(json.dumps(boundaries[stride // 2 - 1 :: stride])),
                    boundaries_schema,
                )
                in_upper_half = col("_key") >= midpoints[col(SLICE_COLUMN)]
                table = table.withColumn(
                    SLICE_COLUMN, 2 * col(SLICE_COLUMN) + in_upper_half.cast("int")
                )
            return with_column_computed_once(
                table.drop("_key"), SLICE_COLUMN, col(SLICE_COLUMN)
            )

        may_span_slices = (
            hash_isin(partition_by, {boundary["_group"] for boundary in boundaries})
            if partition_by
            else lit(True)
        )
        return cls(
            tuple(partition_by), tuple(order_by), 1 << bits, add_slice, may_span_slices
        )

    @classmethod
    def hashed(
        cls,
        spark: SparkSession,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        min_bits: int = 1,
    ) -> Self:
        """Slice every group by the top bits of the first sort column, a 64-bit hash. No sampling is needed."""
        bits = slice_bits(spark, min_bits)
        slice_id = (shiftright(order_by[0], 64 - bits) + (1 << bits - 1)).cast("int")
        return cls(
            tuple(partition_by),
            tuple(order_by),
            1 << bits,
            lambda table: table.withColumn(SLICE_COLUMN, slice_id),
            lit(True),
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice column, unless an earlier step using this order already added it."""
        return df if SLICE_COLUMN in df.columns else self.add_slice(df)

    def scan(
        self, df: DataFrame, keep_order: bool = False, **functions: SlicedWindowFunction
    ) -> DataFrame:
        """Add one column per window function. The sort key must be unique within a group.

        The slice column is retained, so a second scan reuses the shuffle and sort of the first. The broadcast table
        has a row for each slice of a split group: at most two per slice for a sampled order, and one per slice for
        an ungrouped order. With ``keep_order``, slice n becomes partition n of the result.
        """
        df = self.sliced(df)
        carry_over = broadcast(self._inherited(df, functions))
        if keep_order:
            df = df.repartitionById(self.slice_count, SLICE_COLUMN)
        slice_keys = [*self.partition_by, SLICE_COLUMN]
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order_by)
        local_results = {
            f"_own_{name}": f.fold(f.value).over(slice_window.rowsBetween(*f.frame))
            for name, f in functions.items()
        }
        joined = null_safe_join(
            df.withColumns(local_results), carry_over, slice_keys, "left"
        )
        results = {
            name: f.combine(col(f"_own_{name}"), col(f"_from_{name}"))
            for name, f in functions.items()
        }
        return joined.withColumns(results).drop(
            *local_results, *(f"_from_{name}" for name in functions)
        )

    def keys_at(
        self, df: DataFrame, ranks: Callable[[Column], Sequence[Column]]
    ) -> DataFrame:
        """Find the sort keys at the given ranks of each group, sorting only the slices that contain those ranks.

        ``ranks`` maps a group's size to the requested 0-based ranks. The result has the group columns, ``size``, and
        a struct ``key_<i>`` for the i-th rank, which is null if the group is too small. Sort keys need not be unique.
        """
        df = self.sliced(df.select(*self.partition_by, *self.order_by))
        slice_keys = [*self.partition_by, SLICE_COLUMN]
        requested_ranks = ranks(col("size"))

        def contains_rank(rank: Column) -> Column:
            return rank.between(col("_start"), col("_start") + col("count") - 1)

        def count_preceding_rows(window: Window) -> Column:
            return coalesce(
                F.sum("count").over(window.rowsBetween(*_PRECEDING_FRAME)), lit(0)
            )

        summary_window = self._across_slices()
        matching_slices = (
            df.groupBy(*slice_keys)
            .count()
            .withColumns(
                {
                    "_start": count_preceding_rows(summary_window),
                    "size": F.sum("count").over(
                        summary_window.rowsBetween(*_UNBOUNDED_FRAME)
                    ),
                }
            )
            .filter(array_contains(array(*map(contains_rank, requested_ranks)), True))
            .drop("count")
        )
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order_by)
        sort_key = struct(*self.order_by)
        return (
            group_join(df, materialize(matching_slices), slice_keys, "inner")
            .groupBy(*slice_keys, "size", "_start", *self.order_by)
            .count()
            .withColumn("_start", col("_start") + count_preceding_rows(slice_window))
            .filter(array_contains(array(*map(contains_rank, requested_ranks)), True))
            .groupBy(*self.partition_by, "size")
            .agg(
                *(
                    F.max(when(contains_rank(rank), sort_key)).alias(f"key_{index}")
                    for index, rank in enumerate(requested_ranks)
                )
            )
        )

    def _inherited(
        self, df: DataFrame, functions: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        sort_key = struct(*self.order_by)
        summary_window = self._across_slices()
        summaries, carry_over = [], {}
        for name, f in functions.items():
            column = f"_from_{name}"
            summaries.append(
                (
                    f.summarize(f.value, sort_key) if f.summarize else f.fold(f.value)
                ).alias(column)
            )
            frame = (
                _UNBOUNDED_FRAME if f.frame == _UNBOUNDED_FRAME else _PRECEDING_FRAME
            )
            carry_over[column] = f.fold(col(column)).over(
                summary_window.rowsBetween(*frame)
            )
        split_groups = df.filter(self.may_span_slices)
        return (
            split_groups.groupBy(*self.partition_by, SLICE_COLUMN)
            .agg(*summaries)
            .withColumns(carry_over)
        )

    def _across_slices(self) -> Window:
        """Return a window over the per-slice summary rows of each group."""
        return Window.partitionBy(*self.partition_by).orderBy(SLICE_COLUMN)


def with_deterministic_row_number(
    df: DataFrame, name: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Prepend a 0-based row number column, ordered by ``order_by`` and then by a hash of all columns.

    Row numbers are unique. Duplicate rows are collapsed for the shuffle and receive consecutive numbers.
    """
    values = [df[f"`{column}`"] for column in df.columns]
    # xxhash64 skips nulls, so include a null flag for each column.
    digest = xxhash64(*values, *map(isnull, values)).alias("_digest")
    distinct = materialize(
        df.groupBy(*values, digest).agg(F.count("*").alias("_copies"))
    )
    order = SlicedOrder.sampled(distinct, [], [*order_by, "_digest"])
    cumulative_counts = order.scan(distinct, _end=running_sum(col("_copies")))
    runs = cumulative_counts.withColumn(
        "_first",
        expr(f"explode(sequence(_end - _copies, _end - 1, {_NUMBERS_PER_RUN}))"),
    )
    row_index = expr(
        f"explode(sequence(_first, least(_first + {_NUMBERS_PER_RUN}, _end) - 1))"
    )
    return materialize(
        runs.select(row_index.alias(name), *(f"`{column}`" for column in df.columns))
    )


def _pick_slice_boundaries(sample: DataFrame, count: int) -> list[dict]:
    """Return ``count`` evenly spaced sample rows in Spark sort order as JSON dicts, or none if the sample is empty."""
    sorted_sample = sort_array(collect_list(struct(*sample.columns)))
    sample_json = to_json(
        sorted_sample, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )
    keys = json.loads(sample.agg(sample_json).first()[0])
    return (
        [keys[step * len(keys) // (count + 1)] for step in range(1, count + 1)]
        if keys
        else []
    )
