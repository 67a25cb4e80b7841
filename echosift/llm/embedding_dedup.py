"""Near-duplicate vector detection with an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

For unit vectors, a minimum cosine similarity is equivalent to a maximum distance, epsilon. Vectors are sorted by their
cell in an epsilon-wide grid over the leading principal axes, and the sequence is self-joined recursively: interval
pairs whose bounding boxes are more than epsilon apart are pruned, and the rest are split. Projection never increases a
distance, so no link is missed. Spark joins intervals down to blocks of bounded size, and tasks continue the recursion
within each block pair. The pairs between two runs of 16 blocks form a *tile*. A block is shuffled once per tile rather
than once per pair, and a tile emits one row per linked vector, so a large cluster of near-duplicates never has its
pairs materialized. Single-precision vectors are shuffled as stored and converted to double-precision unit vectors only
inside a task.

Pruning depends on the data. If vectors are spread uniformly over all directions, most block pairs within a label remain
candidates and the work is quadratic, though still balanced across tasks.
"""

import math
from collections.abc import Iterator
from functools import cache, partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    first,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
)

from echosift.llm.batches import Batches, map_batches, group_sorted_batches, sum_arrays
from echosift.llm.groups import assign_component_ids
from echosift.operators.components import find_local_roots
from echosift.operators.skew import lookup_join
from echosift.session import materialize_as_table, get_shuffle_partitions

MIN_COSINE = 0.98
GRID_AXES = 16
BLOCK_VALUES = 1 << 17
# Principal axes are computed from at most this many leading dimensions. The choice of axes does not affect the links.
MAX_AXIS_WIDTH = 1024

_FAN_OUT_BITS = 4
_LEAF_VECTORS = 256
# This also keeps epsilon above 2 ** -15, so that a cell index fits in 16 bits.
_ROUNDING_TOLERANCE = 1e-9
_NUMPY_TYPES = {"array<float>": np.float32, "array<double>": np.float64}
_BLOCK_SCHEMA = """scope string, part long, place long, low array<double>, high array<double>,
    nodes binary, copies binary, components binary"""


class _Grid(NamedTuple):
    axes: np.ndarray
    min_cosine: float
    vector_type: str = "array<double>"

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.min_cosine + _ROUNDING_TOLERANCE)

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        return unit_vectors[:, : len(self.axes)] @ self.axes[: unit_vectors.shape[1]]


class _Leaf(NamedTuple):
    rows: slice
    columns: slice
    close: np.ndarray


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    grid_axes: int = GRID_AXES,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id``, ``embedding`` and ``label``.

    Two rows are linked if they have the same label and dimension and their cosine similarity, in double precision, is
    at least ``min_cosine``. ``component_id`` is the smallest id in the connected component, and that row is the one
    kept. ``grid_axes`` and ``block_values`` affect only performance.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or non-finite element.
    Duplicate rows are linked to each other. A row with a null id is linked like any other but is never kept. Other
    columns are ignored, and empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    scope = concat(
        array_size("embedding").cast("string"), lit(":"), col("label").cast("string")
    )
    ((_, stored_type),) = vectors.select("embedding").dtypes
    vector_type = stored_type if stored_type in _NUMPY_TYPES else "array<double>"
    df = vectors.select(
        "vec_id",
        scope.alias("scope"),
        col("embedding").cast(vector_type).alias("vector"),
    )
    digest = struct(xxhash64("scope", "vector"), xxhash64("vector", "scope"))
    df = df.withColumn("digest", when(_is_valid_vector(), digest))
    deduped = materialize_as_table(
        df.filter(_is_valid_vector())
        .groupBy("digest", "scope")
        .agg(
            first("vector").alias("vector"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    grid = _Grid(_compute_principal_axes(deduped, grid_axes), min_cosine, vector_type)
    edges = materialize_as_table(
        _join_blocks(
            materialize_as_table(_build_blocks(deduped, grid, block_values)), grid
        )
    )
    degrees = edges.groupBy(col("b").alias("node")).agg(F.sum("links").alias("links"))
    components = assign_component_ids(
        deduped, edges.filter("a != b").drop("links")
    ).join(degrees, "node", "left")
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    components = materialize_as_table(
        components.select("digest", n_links.alias("n_links"), "component_id")
    )
    component_id = coalesce("component_id", "vec_id").cast("long")
    return lookup_join(df.select("vec_id", "digest"), components, "digest").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _is_valid_vector() -> Column:
    # Spark orders NaN above infinity.
    max_abs = greatest(F.abs(array_max("vector")), F.abs(array_min("vector")))
    return (
        col("scope").isNotNull()
        & (max_abs > 0)
        & (max_abs < math.inf)
        & ~exists("vector", isnull)
    )


def _to_unit_vectors(vectors: pa.ListArray, num_dims: int) -> np.ndarray:
    """L2-normalize the vectors and return them as matrix rows, truncated or zero-padded to ``num_dims``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    # Scaling by a power of two is exact, and keeps the squares from overflowing or underflowing.
    values = np.ldexp(
        values,
        -np.frexp(np.maximum.reduceat(np.abs(values), starts))[1].repeat(lengths),
    )
    values /= np.sqrt(np.add.reduceat(values**2, starts)).repeat(lengths)
    indices = np.arange(num_dims)
    return values.take(starts[:, None] + indices, mode="clip") * (
        indices < lengths[:, None]
    )


def _compute_principal_axes(distinct_vectors: DataFrame, num_axes: int) -> np.ndarray:
    num_dims = min(
        distinct_vectors.agg(F.max(F.size("vector"))).first()[0] or 1, MAX_AXIS_WIDTH
    )

    def compute_moments(batches: Batches) -> Iterator[np.ndarray]:
        for batch in filter(len, batches):
            augmented = np.insert(
                _to_unit_vectors(batch["vector"], num_dims), 0, 1, axis=1
            )
            yield augmented.T @ augmented

    sums = sum_arrays(
        distinct_vectors.select("vector"), compute_moments, (num_dims + 1, num_dims + 1)
    )
    scatter = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) / max(sums[0, 0], 1)
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :num_axes].copy()


def _build_blocks(
    distinct_vectors: DataFrame, grid: _Grid, block_values: int
) -> DataFrame:
    """Sort vectors in grid order and split them into blocks, ordered within a scope by ``part`` and ``place``."""

    def add_cells(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            cells = np.floor(
                grid.project(_to_unit_vectors(batch["vector"], len(grid.axes)))
                / grid.epsilon
            ).astype(np.int16)
            offsets = np.arange(0, cells.size + 1, cells.shape[1])
            yield batch.append_column(
                "cell", pa.ListArray.from_arrays(offsets, cells.ravel())
            )

    def pack_block(rows: pa.RecordBatch, index: int) -> pa.RecordBatch:
        points = grid.project(_to_unit_vectors(rows["vector"], len(rows["vector"][0])))
        block_key = {
            "scope": rows["scope"][0].as_py(),
            "part": TaskContext.get().partitionId(),
            "place": index,
        }
        bounding_box = {"low": points.min(axis=0), "high": points.max(axis=0)}
        payload = {
            "nodes": rows["node"],
            "copies": rows["copies"],
            "components": rows["vector"].flatten(),
        }
        packed = {name: array.to_numpy().tobytes() for name, array in payload.items()}
        return pa.RecordBatch.from_pylist([block_key | bounding_box | packed])

    def to_blocks(batches: Batches) -> Batches:
        for _, group in group_sorted_batches(batches, "scope"):
            yield from (
                pack_block(rows, index)
                for index, rows in enumerate(_split_into_blocks(group, block_values))
            )

    df = distinct_vectors.select("scope", "node", "copies", "vector")
    schema = f"scope string, node long, copies long, vector {grid.vector_type}, cell array<smallint>"
    with_cells = map_batches(df, add_cells, schema)
    order = ["scope", "cell", "node"]
    return map_batches(
        with_cells.repartitionByRange(*order).sortWithinPartitions(*order),
        to_blocks,
        _BLOCK_SCHEMA,
    )


def _split_into_blocks(batches: Batches, block_values: int) -> Batches:
    remainder = []
    for batch in batches:
        block_rows = max(block_values // len(batch["vector"][0]), 1)
        rows = pa.concat_batches([*remainder, batch])
        *full_blocks, last_block = (
            rows[start : start + block_rows]
            for start in range(0, len(rows), block_rows)
        )
        yield from full_blocks
        remainder = [last_block]
    yield from remainder


def _join_blocks(blocks: DataFrame, grid: _Grid) -> DataFrame:
    """Return, per tile, each linked vector ``b`` with its ``links`` count and a vector ``a`` in the same component."""
    tiles = (
        _assign_tiles(blocks, grid)
        .repartition("tile")
        .sortWithinPartitions("tile", "number")
    )
    return map_batches(
        tiles, partial(_link_tiles, grid=grid), "a long, b long, place long, links long"
    )


def _assign_tiles(blocks: DataFrame, grid: _Grid) -> DataFrame:
    """Replicate each block to every ``tile`` that needs it, with its ``partners`` of equal or higher ``number``."""
    num_partitions, stride = (
        1 + (value or 0) for value in blocks.agg(F.max("part"), F.max("place")).first()
    )
    blocks = blocks.withColumn("number", col("part") * stride + col("place"))
    tile = concat_ws(":", *(shiftright(side, _FAN_OUT_BITS) for side in "ab"), "scope")
    return (
        _find_candidate_block_pairs(
            blocks.select("scope", "number", "low", "high"),
            num_partitions * stride,
            grid,
        )
        .withColumn("number", explode(F.array("a", "b")))
        .groupBy("scope", "number", tile.alias("tile"))
        .agg(collect_set(when(col("number") == col("a"), col("b"))).alias("partners"))
        .join(blocks, ["scope", "number"])
        .select("tile", "number", "partners", "nodes", "copies", "components")
    )


def _find_candidate_block_pairs(
    boxes: DataFrame, block_number_limit: int, grid: _Grid
) -> DataFrame:
    """Split interval pairs from the whole sequence down to block pairs ``a <= b``, pruning those beyond epsilon."""
    axes = range(grid.axes.shape[1])
    low = F.array(*(F.min(boxes.low[i]) for i in axes))
    high = F.array(*(F.max(boxes.high[i]) for i in axes))
    dist_sq = expr(
        " + ".join(
            f"pow(greatest(low_a[{i}] - high_b[{i}], low_b[{i}] - high_a[{i}], 0), 2)"
            for i in axes
        )
    )
    pairs = boxes.select(
        "scope", *(lit(0).cast("long").alias(side) for side in "ab")
    ).distinct()
    for shift in reversed(range(0, block_number_limit.bit_length(), _FAN_OUT_BITS)):
        intervals = (
            boxes.groupBy("scope", shiftright("number", shift)).agg(low, high)
            if shift
            else boxes
        )
        pairs = pairs.toDF("scope", "parent_a", "parent_b")
        for side in "ab":
            children = intervals.toDF("scope", side, f"low_{side}", f"high_{side}")
            children = children.withColumn(
                f"parent_{side}", shiftright(side, _FAN_OUT_BITS)
            )
            pairs = pairs.join(children, ["scope", f"parent_{side}"])
        pairs = pairs.filter(
            (col("a") <= col("b")) & (dist_sq <= grid.epsilon**2)
        ).select("scope", "a", "b")
        if shift:
            # Repartition to avoid skew: otherwise all pairs of a scope would expand in the task holding its first pair.
            pairs = pairs.repartition(
                get_shuffle_partitions(boxes.sparkSession), "scope", "a", "b"
            )
    return pairs


def _link_tiles(batches: Batches, grid: _Grid) -> Batches:
    for _, group in group_sorted_batches(batches, "tile"):
        blocks = [block for batch in group for block in batch.to_pylist()]
        nodes, copies = (
            np.frombuffer(b"".join(row[name] for row in blocks), np.int64)
            for name in ("nodes", "copies")
        )
        sizes = [len(block["nodes"]) // nodes.itemsize for block in blocks]
        unit_vectors = np.concatenate(
            [
                _unpack_unit_vectors(block["components"], size, grid)
                for block, size in zip(blocks, sizes)
            ]
        )
        block_bounds = pairwise(accumulate(sizes, initial=0))
        intervals = {
            block["number"]: range(*bounds)
            for block, bounds in zip(blocks, block_bounds)
        }
        pairs = [
            (intervals[block["number"]], intervals[other])
            for block in blocks
            for other in block["partners"]
        ]
        degrees, roots = _aggregate_links(
            _join_intervals(unit_vectors, pairs, grid), copies
        )
        first_block = np.full(len(nodes), blocks[0]["number"])
        yield pa.record_batch(
            {"a": nodes[roots], "b": nodes, "place": first_block, "links": degrees}
        ).filter(degrees > 0)


def _unpack_unit_vectors(packed: bytes, num_vectors: int, grid: _Grid) -> np.ndarray:
    values = np.frombuffer(packed, _NUMPY_TYPES[grid.vector_type])
    num_dims = len(values) // num_vectors
    return _to_unit_vectors(
        pa.ListArray.from_arrays(np.arange(0, len(values) + 1, num_dims), values),
        num_dims,
    )


def _join_intervals(
    unit_vectors: np.ndarray, pairs: list[tuple[range, range]], grid: _Grid
) -> Iterator[_Leaf]:
    """Yield the leaves that contain links, covering each link once. Paired intervals must be identical or disjoint."""
    points = grid.project(unit_vectors)

    @cache
    def get_bounding_box(interval: range) -> tuple[np.ndarray, np.ndarray]:
        interval_points = points[interval.start : interval.stop]
        return interval_points.min(axis=0), interval_points.max(axis=0)

    pending = list(pairs)
    while pending:
        a, b = sorted(pending.pop(), key=len, reverse=True)
        (low_a, high_a), (low_b, high_b) = get_bounding_box(a), get_bounding_box(b)
        if (
            np.linalg.norm(np.maximum(low_a - high_b, low_b - high_a).clip(0))
            > grid.epsilon
        ):
            continue
        if len(a) > _LEAF_VECTORS:
            left, right = a[: len(a) // 2], a[len(a) // 2 :]
            pending += (
                [(left, left), (left, right), (right, right)]
                if a == b
                else [(left, b), (right, b)]
            )
            continue
        rows = slice(a.start, a.stop)
        columns = slice(b.start, b.stop)
        is_similar = unit_vectors[rows] @ unit_vectors[columns].T >= grid.min_cosine
        is_similar = np.triu(is_similar, 1) if a == b else is_similar
        if is_similar.any():
            yield _Leaf(rows, columns, is_similar)


def _aggregate_links(
    leaves: Iterator[_Leaf], copies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's degree, weighted by its neighbors' ``copies``, and the smallest index in its component."""
    degrees = np.zeros(len(copies), np.int64)
    roots = np.arange(len(copies))
    for rows, columns, is_similar in leaves:
        degrees[rows] += is_similar @ copies[columns]
        degrees[columns] += copies[rows] @ is_similar
        # In a dense cluster, nearly every link joins two vectors that are already in the same component.
        a, b = np.nonzero(is_similar & (roots[rows, None] != roots[columns]))
        if len(a):
            roots = find_local_roots(len(roots), roots[rows][a], roots[columns][b])[
                roots
            ]
    return degrees, roots
