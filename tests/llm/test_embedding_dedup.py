import math
from collections import Counter

import numpy as np
import pytest

from echosift.llm.embedding_dedup import (
    _build_blocks,
    _find_candidate_block_pairs,
    _Grid,
    _join_blocks,
    _assign_tiles,
    find_embedding_duplicates,
)
from echosift.session import materialize_as_table
from tests.llm.corpus import connected_components, frame, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def clustered_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Generate labelled vectors: a dense cluster (a third of all rows), loose clusters, a long chain and duplicates."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 6))
    angles = np.arange(0, 3, 0.15)
    chain = np.pad(np.stack([np.cos(angles), np.sin(angles)], axis=1), ((0, 0), (0, 4)))
    dense = centres[0] + rng.normal(0, 0.12, (400, 6))
    loose = np.repeat(centres, 18, axis=0) + rng.normal(0, 0.25, (720, 6))
    vectors = np.concatenate([chain, dense, loose, loose[:30], loose[:30] * 3])
    labels = np.concatenate([np.zeros(420, int), np.arange(780) % 2])
    order = rng.permutation(len(vectors))
    return vectors[order], labels[order]


@pytest.mark.parametrize("block_values", [1 << 17, 60])
def test_matches_brute_force_across_block_sizes(spark, block_values):
    vectors, labels = clustered_vectors()
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    groups = connected_components(len(normalized), np.argwhere(adjacency).tolist())
    df = frame(
        spark, zip(range(len(normalized)), vectors.tolist(), labels.tolist()), SCHEMA
    )

    result = (
        find_embedding_duplicates(df, block_values=block_values)
        .orderBy("vec_id")
        .collect()
    )

    assert result == [
        (vec_id, adjacency[vec_id].sum(), group, vec_id == group)
        for vec_id, group in enumerate(groups)
    ]


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    # Each label has one pair whose cosine similarity is within float32 rounding error of the threshold.
    angles = np.random.default_rng(0).uniform(0, 6, (60, 1)) + [0, math.acos(0.98)]
    pairs = (
        np.stack([np.cos(angles), np.sin(angles)], axis=2)
        .astype(np.float32)
        .astype(np.float64)
    )
    linked = (
        pairs.prod(axis=1).sum(axis=1) / np.linalg.norm(pairs, axis=2).prod(axis=1)
        >= 0.98
    )
    rows = [
        (vec_id, vector, vec_id // 2)
        for vec_id, vector in enumerate(pairs.reshape(-1, 2).tolist())
    ]

    result = (
        find_embedding_duplicates(frame(spark, rows, SCHEMA.replace("double", "float")))
        .orderBy("vec_id")
        .collect()
    )

    assert (
        10 < linked.sum() < 50
        and [row.n_links for row in result] == linked.repeat(2).tolist()
    )


def test_prunes_distant_block_pairs(spark):
    circle = [("all", i, 1, [math.cos(i / 100), math.sin(i / 100)]) for i in range(628)]
    grid = _Grid(np.eye(2), 0.98)
    df = frame(
        spark, circle, "scope string, node long, copies long, vector array<double>"
    )
    blocks = (
        _build_blocks(df, grid, 20)
        .selectExpr("scope", "part * 100 + place AS number", "low", "high")
        .cache()
    )

    assert (
        _find_candidate_block_pairs(blocks, 800, grid).count()
        < 0.35 * blocks.count() ** 2 / 2
    )


def test_dense_cluster_is_shuffled_and_aggregated_per_tile_not_per_pair(spark):
    cluster = [("all", i, 1, [1.0, i / 1e4]) for i in range(640)]
    grid = _Grid(np.eye(2), 0.98)
    df = frame(
        spark, cluster, "scope string, node long, copies long, vector array<double>"
    )
    blocks = materialize_as_table(_build_blocks(df, grid, 20))

    links_by_node = _join_blocks(blocks, grid).toPandas().groupby("b").links

    assert (
        _assign_tiles(blocks, grid).count() <= 6 * blocks.count()
        and links_by_node.count().max() <= 6
    )
    assert links_by_node.sum().tolist() == [len(cluster) - 1] * len(cluster)


def test_invalid_vectors_are_isolated_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    isolated = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    isolated += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0], 2),
        (33, [1.0, 1.0, 0.0], 1),
    ]
    linked = [
        (2, [1.0, 1.0], 1),
        (2, [1.0, 1.0], 1),
        (3, [1e300, 1e300], 1),
        (None, [1e-300, 1e-300], 1),
    ]

    result = find_embedding_duplicates(
        with_clashing_columns(frame(spark, isolated + linked, SCHEMA))
    ).collect()

    expected = [(row[0], 0, row[0], True) for row in isolated] + [
        (row[0], 3, 2, row[0] == 2) for row in linked
    ]
    assert Counter(map(tuple, result)) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(frame(spark, [], SCHEMA)).collect() == []
