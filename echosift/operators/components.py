"""Connected components by iterative graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from echosift.operators.skew import lookup_join
from echosift.session import (
    add_library_to_worker_path,
    materialize,
    materialize_as_table,
)

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node ID in its component. Root nodes themselves are omitted.

    ``edges`` has the bigint columns ``a``, ``b`` and ``place``, a locality key that tends to be close for adjacent
    edges. Each pass contracts the components within each chunk of nearby edges, then drops self-loops before the
    next pass. A chain of any length therefore converges in a few passes, and no task holds more than one chunk in
    memory.
    """
    contractions = []
    while not contractions or not edges.isEmpty():
        mapping = materialize(
            _contract_chunks(edges, edges_per_chunk)
            .groupBy("node")
            .agg(F.min("root").alias("root"))
        )
        contractions.append(mapping)
        edges = materialize_as_table(
            replace_with_roots(replace_with_roots(edges, "a", mapping), "b", mapping)
            .filter(col("a") != col("b"))
            .groupBy(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .agg(F.min("place").alias("place"))
        )
    roots = contractions.pop()
    for previous in reversed(contractions):
        # Deduplicate: a node contracted in one chunk can still be a root in another, so it may be listed twice.
        roots = materialize_as_table(
            replace_with_roots(previous, "root", roots).unionByName(roots).distinct()
        )
    return roots


def replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their roots."""
    lookup = roots.select(col("node").alias(column), col("root").alias("_root"))
    return (
        lookup_join(df, lookup, column)
        .withColumn(column, coalesce("_root", column))
        .drop("_root")
    )


def find_local_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each node 0 to ``num_nodes - 1`` of a task-local graph."""
    root = np.arange(num_nodes)
    while not np.array_equal(a, b):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        a, b = root[a], root[b]
    return root


def _contract_chunks(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    add_library_to_worker_path(edges.sparkSession)

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(chunk)
        nodes, indices = np.unique(
            np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()]),
            return_inverse=True,
        )
        root = find_local_roots(len(nodes), *indices.reshape(2, -1))
        is_non_root = nodes != nodes[root]
        return pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[root][is_non_root]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += batch.num_rows
            if num_edges >= edges_per_chunk:
                yield contract_chunk(chunk)
                chunk, num_edges = [], 0
        if num_edges:
            yield contract_chunk(chunk)

    sorted_edges = edges.repartitionByRange("place", "a", "b").sortWithinPartitions(
        "place", "a", "b"
    )
    return sorted_edges.select("a", "b").mapInArrow(
        contract_partition, "node bigint, root bigint"
    )
