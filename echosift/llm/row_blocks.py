"""Store vectors as row blocks of an MLlib ``BlockMatrix`` and compute the two matrix products needed for whitening.

The matrix is tall and skinny, only one block wide. By default, MLlib would compute the scatter matrix in a single task
and the projection in only sqrt(n) of n available tasks, so both products are restructured here for full parallelism.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from echosift.llm.batches import Batches, map_batches
from echosift.session import materialize_as_table

VALUES_PER_BLOCK = 1 << 18
# Each matrix multiplication task holds all its blocks in memory at once.
VALUES_PER_TASK = 1 << 21


@dataclass(frozen=True)
class RowBlocks:
    """Equal-length vectors materialized as a table with one row per block, so retried tasks read identical blocks.

    ``keys`` holds the block keys in ascending order; a key's position is its block index in the matrix. Like MLlib's
    own multiplication plan, the keys use a few bytes of driver memory per `VALUES_PER_BLOCK` values.
    """

    table: DataFrame
    keys: np.ndarray
    count: int
    sums: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, dimensions: int) -> Self:
        """Group rows into blocks. Each row needs a ``vector`` of ``dimensions`` finite doubles and a pass-through ``tag``."""
        tag_type = df.schema["tag"].dataType
        keyed = df.select(monotonically_increasing_id().alias("key"), "tag", "vector")
        schema_template = keyed.select(
            "key",
            array(lit(None).cast(tag_type)).alias("tags"),
            col("vector").alias("sums"),
        )
        schema = (
            schema_template.schema.toNullable()
            .add("size", "long")
            .add("values", "binary")
        )
        table = materialize_as_table(
            map_batches(keyed, partial(_pack_blocks, dimensions=dimensions), schema)
        )
        sizes = table.select("key", "size").toArrow()
        totals = (
            table.select(posexplode("sums"))
            .groupBy("pos")
            .agg(F.sum("col").alias("sum"))
            .toArrow()
        )
        sums = np.bincount(
            totals["pos"].to_numpy(), totals["sum"].to_numpy(), dimensions
        )
        return cls(
            table,
            np.sort(sizes["key"].to_numpy()),
            int(sizes["size"].to_numpy().sum()),
            sums,
        )

    def scatter(self, centre: np.ndarray) -> np.ndarray:
        """Compute the scatter matrix ``X.T @ X``, where ``X`` holds the centred vectors."""
        matrix = self._centred(centre, width=1).persist(StorageLevel.DISK_ONLY)
        java_matrix, java_transpose = (
            operand._java_matrix_wrapper._java_model
            for operand in (matrix, matrix.transpose())
        )
        try:
            # Only the JVM API can split the inner dimension, which here spans all rows.
            product = BlockMatrix(
                java_transpose.multiply(java_matrix, self._tasks),
                len(centre),
                len(centre),
            )
            return product.toLocalMatrix().toArray()
        finally:
            java_matrix.blocks().unpersist(False)

    def project(self, centre: np.ndarray, projection: np.ndarray) -> DataFrame:
        """Return each row's ``tag`` and its centred ``vector`` multiplied by ``projection``.

        The blocks are reshaped into a square grid and multiplied by a block-diagonal matrix with one copy of
        ``projection`` per grid column. This yields the same blocks as the direct product, but MLlib partitions it evenly.
        """
        spark, keys = self.table.sparkSession, self.keys
        width, (input_dim, output_dim) = math.isqrt(len(keys) - 1) + 1, projection.shape
        diagonal_blocks = spark.sparkContext.range(width, numSlices=self._tasks).map(
            lambda i: ((i, i), _to_dense_matrix(projection))
        )
        diagonal_matrix = BlockMatrix(
            diagonal_blocks,
            input_dim,
            output_dim,
            width * input_dim,
            width * output_dim,
        )

        def to_row(block: tuple[tuple[int, int], DenseMatrix]) -> tuple[int, bytes]:
            (row, column), values = block
            return int(keys[row * width + column]), values.toArray().tobytes()

        blocks = (
            self._centred(centre, width).multiply(diagonal_matrix).blocks.map(to_row)
        )
        projected = spark.createDataFrame(blocks, "key long, values binary")
        tagged = self.table.select("key", "tags").join(projected.hint("merge"), "key")
        schema = self.table.select(
            get("tags", 0).alias("tag"), col("sums").alias("vector")
        ).schema
        return map_batches(
            tagged, partial(_unpack_blocks, dimensions=output_dim), schema
        )

    @property
    def _tasks(self) -> int:
        min_tasks = min(
            len(self.keys), self.table.sparkSession.sparkContext.defaultParallelism
        )
        return max(math.ceil(self.count * len(self.sums) / VALUES_PER_TASK), min_tasks)

    def _centred(self, centre: np.ndarray, width: int) -> BlockMatrix:
        """Subtract ``centre`` from each vector and arrange the blocks in a grid ``width`` blocks wide."""
        keys, dimensions = self.keys, len(centre)

        def to_matrix_block(block: Row) -> tuple[tuple[int, int], DenseMatrix]:
            vectors = np.frombuffer(block["values"]).reshape(-1, dimensions)
            return divmod(
                int(keys.searchsorted(block["key"])), width
            ), _to_dense_matrix(vectors - centre)

        blocks = self.table.select("key", "values").rdd.map(to_matrix_block)
        rows_per_block = _rows_per_block(dimensions)
        return BlockMatrix(
            blocks,
            rows_per_block,
            dimensions,
            math.ceil(len(keys) / width) * rows_per_block,
            width * dimensions,
        )


def _rows_per_block(dimensions: int) -> int:
    return max(VALUES_PER_BLOCK // dimensions, 1)


def _to_dense_matrix(values: np.ndarray) -> DenseMatrix:
    return DenseMatrix(*values.shape, values.ravel(order="F"))


def _rebatch(batches: Batches, batch_size: int) -> Iterator[pa.RecordBatch]:
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        cutoff = len(rows) - len(rows) % batch_size
        yield from (
            rows[start : start + batch_size] for start in range(0, cutoff, batch_size)
        )
        remainder = [rows[cutoff:]]
    yield from filter(len, remainder)


def _pack_blocks(batches: Batches, dimensions: int) -> Batches:
    for batch in _rebatch(batches, _rows_per_block(dimensions)):
        vectors = batch["vector"].flatten().to_numpy().reshape(-1, dimensions)
        tags = pa.ListArray.from_arrays([0, len(batch)], batch["tag"])
        block = {
            "sums": [vectors.sum(axis=0)],
            "size": [len(batch)],
            "values": [vectors.tobytes()],
        }
        yield pa.record_batch({"key": batch["key"][:1], "tags": tags, **block})


def _unpack_blocks(batches: Batches, dimensions: int) -> Batches:
    for batch in batches:
        for tags, values in zip(batch["tags"], batch["values"]):
            offsets = np.arange(len(tags) + 1, dtype=np.int32) * dimensions
            vectors = pa.ListArray.from_arrays(offsets, np.frombuffer(values.as_py()))
            yield pa.record_batch({"tag": tags.values, "vector": vectors})
