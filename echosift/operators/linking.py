"""Cluster radar returns into chains by proximity in space and time.

Pairwise comparison is quadratic in dense areas, such as around a moored ship. Instead, returns are bucketed into grid
cells small enough that all returns in a cell are linked, leaving only links between cells to find. Most neighbouring
cell pairs are resolved by their bounding boxes or their first and last returns. The rest are subdivided until resolved.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    lit,
    rint,
    struct,
    when,
)

from echosift.functions.times import epoch_micros
from echosift.operators.cleaning import filter_timestamped
from echosift.operators.components import connected_components, replace_with_roots
from echosift.operators.motion import with_position
from echosift.operators.skew import lookup_join
from echosift.operators.tracks import track_profile
from echosift.session import materialize, materialize_as_table

# One radar range cell and two scan intervals.
MAX_LINK_METRES = 150.0
MAX_LINK_SECONDS = 10

AXES = ("x", "y", "t")
# Cell side length as a fraction of the link distance. Below 1 / sqrt(2), opposite corners are still linked.
CELL_SIZE_RATIO = 2 / 3
# Block size for the neighbour search, in cells per axis. This bounds the number of candidate pairs per block.
CELLS_PER_BLOCK = {"x": 8, "y": 8, "t": 4}
# Cells with at most this many returns are split into individual points, and larger cells into octants.
SMALL_CELL_THRESHOLD = 16


def link_returns(
    returns: DataFrame,
    id_column: str = "message_id",
    max_metres: float = MAX_LINK_METRES,
    max_seconds: int = MAX_LINK_SECONDS,
) -> DataFrame:
    """Assign ``chain_id`` and ``chain_size`` to each conformed return that has a position and a timestamp.

    Two returns are linked if they are at most ``max_metres`` and ``max_seconds`` apart. A chain is a connected
    component of linked returns, identified by its minimum id. Ids must be unique.
    """
    max_gap = {"x": max_metres, "y": max_metres, "t": max_seconds * 1_000_000}
    cell_size = {
        "x": max_metres * CELL_SIZE_RATIO,
        "y": max_metres * CELL_SIZE_RATIO,
        "t": max_gap["t"],
    }
    points = materialize(
        with_position(
            filter_timestamped(returns).dropna(subset=["range_m", "azimuth_deg"])
        )
        .select(id_column, "x_m", "y_m", epoch_micros(col("ts")))
        .toDF("id", *AXES)
    ).withColumn(
        "grid",
        struct(
            *(
                _floor_as_double(col(axis) / cell_size[axis]).alias(axis)
                for axis in AXES
            )
        ),
    )
    cells = materialize(
        points.groupBy("grid").agg(
            F.min("id").alias("cell"), _bounding_box_agg().alias("box")
        )
    )

    roots = connected_components(_find_cell_links(points, cells, max_gap, cell_size))
    chains = replace_with_roots(cells.select("grid", "cell", "box.size"), "cell", roots)
    chains = materialize(chains.withColumnRenamed("cell", "chain_id"))
    chain_sizes = chains.groupBy("chain_id").agg(F.sum("size").alias("chain_size"))
    members = lookup_join(points, lookup_join(chains, chain_sizes, "chain_id"), "grid")
    return members.select(col("id").alias(id_column), "chain_id", "chain_size")


def chain_profile(returns: DataFrame, id_column: str = "message_id") -> DataFrame:
    """Profile each chain as if it were a track."""
    chained = returns.join(link_returns(returns, id_column), id_column).withColumn(
        "track_id", col("chain_id")
    )
    return track_profile(chained).withColumnRenamed("track_id", "chain_id")


def _find_cell_links(
    points: DataFrame,
    cells: DataFrame,
    max_gap: dict[str, float],
    cell_size: dict[str, float],
) -> DataFrame:
    """Return the cell pairs (``a``, ``b``) connected by at least one pair of linked returns."""
    pairs = materialize(
        _prune_and_flag_pairs(_neighbours(cells, max_gap, cell_size), max_gap)
    )
    link_dfs = [pairs.filter("linked")]
    unresolved = pairs.filter("NOT linked")
    if not unresolved.isEmpty():
        link_dfs += _resolve_candidate_pairs(
            unresolved, _select_pair_points(unresolved, points, cells), max_gap
        )
    return reduce(DataFrame.unionByName, link_dfs).select(
        "a", "b", col("a_box.t_min").alias("place")
    )


def _resolve_candidate_pairs(
    unresolved: DataFrame, points: DataFrame, max_gap: dict[str, float]
) -> Iterator[DataFrame]:
    """Iteratively subdivide unresolved pairs and yield the links found. A cell pair is not split again once linked."""
    while not unresolved.isEmpty():
        points, candidates = _subdivide_pairs(points, unresolved)
        pairs = materialize_as_table(_prune_and_flag_pairs(candidates, max_gap))
        linked = pairs.filter("linked")
        yield linked
        unresolved = pairs.filter("NOT linked").join(linked, ["a", "b"], "left_anti")


def _neighbours(
    cells: DataFrame, max_gap: dict[str, float], cell_size: dict[str, float]
) -> DataFrame:
    """Generate candidate pairs by joining each cell to later cells in the blocks within link distance."""
    left_cells = cells.select(col("cell").alias("a"), col("box").alias("a_box"))
    right_cells = cells.select(col("cell").alias("b"), col("box").alias("b_box"))
    for axis in AXES:
        block_width = cell_size[axis] * CELLS_PER_BLOCK[axis]
        # The right cell is keyed by its minimum corner. It is the later cell, so the time axis needs no lookback.
        lookback = 0 if axis == "t" else max_gap[axis] + cell_size[axis] + 1
        bounds = col(f"a_box.{axis}_min") - lookback, col(f"a_box.{axis}_max") + (
            max_gap[axis] + 1
        )
        blocks = array_distinct(
            array(*(_floor_as_double(bound / block_width) for bound in bounds))
        )
        left_cells = left_cells.withColumn(f"block_{axis}", explode(blocks))
        right_cells = right_cells.withColumn(
            f"block_{axis}", _floor_as_double(col(f"b_box.{axis}_min") / block_width)
        )
    a_start = col("a_box.t_min")
    b_start = col("b_box.t_min")
    return (
        left_cells.join(right_cells, [f"block_{axis}" for axis in AXES])
        .filter((a_start < b_start) | ((a_start == b_start) & (col("a") < col("b"))))
        .withColumns({f"{side}_part": col(side).cast("string") for side in "ab"})
    )


def _prune_and_flag_pairs(pairs: DataFrame, max_gap: dict[str, float]) -> DataFrame:
    """Drop pairs whose bounding boxes are too far apart, and set ``linked`` if a's last point links to b's first."""

    def within_link_distance(dx: Column, dy: Column, dt: Column) -> Column:
        return (dx * dx + dy * dy <= max_gap["x"] ** 2) & (F.abs(dt) <= max_gap["t"])

    a, b = col("a_box"), col("b_box")
    gaps = [
        greatest(
            a[f"{axis}_min"] - b[f"{axis}_max"],
            b[f"{axis}_min"] - a[f"{axis}_max"],
            lit(0),
        )
        for axis in AXES
    ]
    is_linked = within_link_distance(
        *(a["last"][axis] - b["first"][axis] for axis in AXES)
    )
    return pairs.filter(within_link_distance(*gaps)).select(
        "a", "b", "a_part", "b_part", a, b, is_linked.alias("linked")
    )


def _select_pair_points(
    pairs: DataFrame, points: DataFrame, cells: DataFrame
) -> DataFrame:
    """Return the points of the cells in ``pairs``, with ``part`` initialized to the cell id."""
    paired_cells = cells.join(
        pairs.select(explode(array("a", "b")).alias("cell")), "cell", "left_semi"
    )
    parts = paired_cells.select("grid", col("cell").cast("string").alias("part"))
    return materialize(lookup_join(points, parts, "grid", "inner").drop("grid"))


def _subdivide_pairs(
    points: DataFrame, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split both sides of each pair into subcells. Return the reassigned points and the candidate subcell pairs."""
    side_structs = [
        struct(col(f"{side}_part").alias("part"), col(f"{side}_box").alias("box"))
        for side in "ab"
    ]
    parts = pairs.select(inline(array(*side_structs))).distinct()
    box = col("box")
    octant_bits = [
        (col(axis) - box[f"{axis}_min"] > box[f"{axis}_max"] - col(axis)).cast("int")
        for axis in AXES
    ]
    subcell_id = when(
        box["size"] <= SMALL_CELL_THRESHOLD, col("id").cast("string")
    ).otherwise(concat(*octant_bits))
    points = materialize_as_table(
        lookup_join(points, parts, "part", "inner").select(
            "id",
            *AXES,
            col("part").alias("whole"),
            concat_ws("/", "part", subcell_id).alias("part"),
        )
    )
    subcells = points.groupBy("whole", "part").agg(_bounding_box_agg())
    candidates = pairs.select(
        "a", "b", col("a_part").alias("a_whole"), col("b_part").alias("b_whole")
    )
    for side in "ab":
        candidates = candidates.join(
            subcells.toDF(f"{side}_whole", f"{side}_part", f"{side}_box"),
            f"{side}_whole",
        )
    return points, candidates


def _bounding_box_agg() -> Column:
    """Aggregate points into a struct of their count, bounding box, and earliest and latest point."""
    point = struct("t", "x", "y")
    return struct(
        count("*").alias("size"),
        *(F.min(axis).alias(f"{axis}_min") for axis in AXES),
        *(F.max(axis).alias(f"{axis}_max") for axis in AXES),
        F.min(point).alias("first"),
        F.max(point).alias("last"),
    )


def _floor_as_double(value: Column) -> Column:
    """Return the floor as a double, so that extreme coordinates do not saturate at the maximum integer."""
    nearest = rint(value)
    return nearest - (nearest > value).cast("double") + 0.0
