"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from echosift.session import add_library_to_worker_path, apply_default_settings

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2 << 20
BATCH_BYTES = 2 * SLICE_BYTES
MAX_BUFFERED_KEYS = 1 << 18


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Run a function from this library with ``mapInArrow``, then release memory, since Python workers are reused."""

    def run_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    _configure_session(df.sparkSession)
    return df.mapInArrow(run_and_release_memory, schema)


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_columns: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices holding a few megabytes of ``text`` or one long text."""

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        slices = bounded_slices(pc.binary_length(columns[0]).fill_null(0).to_numpy())
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    _configure_session(SparkSession.active())
    return arrow_udf(apply_to_slices, return_type)(text, *extra_columns)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine named arrays of equal length into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def pack_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive runs of ``values`` with the given ``lengths`` into one binary value each, without copying."""
    offsets = np.append(0, lengths.cumsum() * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def bounded_slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> list[slice]:
    """Split rows into slices whose total size, excluding each slice's last row, is less than ``limit``."""
    buckets = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return [
        slice(*ends)
        for ends in pairwise(
            [*np.flatnonzero(np.diff(buckets, prepend=-1)).tolist(), len(sizes)]
        )
    ]


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches so that each holds a few megabytes of ``text`` or one long text."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in bounded_slices(pc.binary_length(batch["text"]).to_numpy())
        )


def group_sorted_batches(
    batches: Batches, column: str
) -> Iterator[tuple[object, Batches]]:
    """Lazily group batches already sorted by ``column`` into ``(value, batches)`` pairs."""

    def split_at_group_boundaries() -> Batches:
        for batch in batches:
            run_ends = pc.run_end_encode(batch[column]).run_ends.to_pylist()
            yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))

    return groupby(split_at_group_boundaries(), lambda chunk: chunk[column][0].as_py())


def sum_counts(
    df: DataFrame, count_func: Callable[[pa.RecordBatch], pa.Table], keys: list[str]
) -> DataFrame:
    """Apply ``count_func`` to each text slice and sum the resulting ``count`` column by the string ``keys``."""

    def count_slices(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            yield from count_func(batch).combine_chunks().to_batches()

    counts = map_batches(
        df, count_slices, ", ".join([*(f"{key} string" for key in keys), "count long"])
    )
    return counts.groupBy(*keys).agg(F.sum("count").alias("count"))


def partial_sums_by_key(
    tables: Iterable[pa.Table], key: str, max_keys: int = MAX_BUFFERED_KEYS
) -> Batches:
    """Sum the non-key columns by ``key`` within a task, flushing partial sums once ``max_keys`` keys are buffered."""
    buffered = []
    for table in tables:
        value_columns = [name for name in table.column_names if name != key]
        groups = pa.concat_tables([*buffered, table]).group_by(key, use_threads=False)
        sums = groups.aggregate([(name, "sum") for name in value_columns])
        buffered = [
            sums.rename_columns({f"{name}_sum": name for name in value_columns}).select(
                table.column_names
            )
        ]
        if len(sums) >= max_keys:
            yield from buffered.pop().to_batches()
    for remaining in buffered:
        yield from remaining.to_batches()


def sum_arrays(
    df: DataFrame,
    func: Callable[[Batches], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays of ``shape`` that ``func`` yields across all tasks. Only the total is collected to the driver."""
    size = int(np.prod(shape))

    def sum_partition(batches: Batches) -> Batches:
        total = sum((array.ravel() for array in func(batches)), np.zeros(size))
        indices = np.flatnonzero(total)
        yield pa.record_batch({"place": indices, "value": total[indices]})

    partial_sums = map_batches(df, sum_partition, "place long, value double")
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return (
        np.bincount(sums["place"].to_numpy(), sums["value"].to_numpy(), size)
        .astype(float)
        .reshape(shape)
    )


def _configure_session(spark: SparkSession) -> None:
    """Make the library importable on workers and cap the Arrow batch size, unless the session already sets one.

    Each batch is copied several times off-heap, into buffers that never shrink from their peak size.
    """
    add_library_to_worker_path(spark)
    apply_default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizer use the C allocator, and glibc retains freed memory until malloc_trim is called.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
