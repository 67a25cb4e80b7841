"""Tests for radar return linking and connected components against a brute-force pairwise reference."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest

from echosift.operators.components import connected_components
from echosift.operators.linking import link_returns
from tests.compare import collect_rows
from tests.station import START


def least_reachable(nodes, edges):
    parent = dict(zip(nodes, nodes))

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def scattered(draw):
    return draw.uniform([-1500, -1500, 0], [1500, 1500, 60], (1000, 3))


def crowds(draw):
    """Generate dense clusters separated by gaps just below or just above the linking thresholds."""
    centres = [
        (5000, 0, 5),
        (5186, 10, 5),
        (5000, 215, 5),
        (5030, 30, 24.9),
        (4850, -145, 12),
        (4700, 0, 0),
    ]
    return np.concatenate(
        [
            centre + draw.uniform([-20, -20, -5], [20, 20, 5], (300, 3))
            for centre in centres
        ]
    )


def rails(draw):
    """Generate two parallel diagonal lines whose bounding boxes are within linking distance but whose points are not."""
    x = draw.uniform(0, 300, 600)
    return np.column_stack(
        [x, x + np.arange(600) % 2 * 150.5 * np.sqrt(2), draw.uniform(0, 8, 600)]
    )


def voyage(draw):
    """Generate a long chain crossing azimuth 0 in exact ten-second steps, plus duplicates and extreme coordinates."""
    steps = np.arange(1200)
    path = np.column_stack(
        [
            np.full(1200, 3000.0),
            (steps - 600) * 70.0,
            steps * 10.0 + (steps > 900) * 1e-6,
        ]
    )
    return np.concatenate(
        [path, np.tile([0.0, 0.0, 0.0], (300, 1)), [[1e150, 0, 0], [2e150, 0, 0]]]
    )


@pytest.mark.parametrize("scene", [scattered, crowds, rails, voyage])
def test_link_returns_matches_brute_force_reference(spark, scene):
    rng = np.random.default_rng(3)
    x, y, seconds = rng.permutation(scene(rng)).T
    micros = np.rint(seconds * 1e6)
    returns = pa.table(
        {
            "message_id": np.arange(len(x)),
            "range_m": np.hypot(x, y),
            "azimuth_deg": np.degrees(np.arctan2(y, x)),
            "ts": [
                (START + timedelta(microseconds=offset)).isoformat()
                for offset in micros
            ],
        }
    )
    returns = spark.createDataFrame(returns)

    chains = collect_rows(
        link_returns(returns.withColumn("ts", returns.ts.cast("timestamp_ntz")))
    )

    adjacency = (np.hypot(x[:, None] - x, y[:, None] - y) <= 150) & (
        abs(micros[:, None] - micros) <= 10e6
    )
    roots = least_reachable(range(len(x)), np.argwhere(np.triu(adjacency)).tolist())
    sizes = Counter(roots.values())
    assert sorted(tuple(row.values()) for row in chains) == [
        (node, root, sizes[root]) for node, root in roots.items()
    ]


def test_components_spanning_chunks_are_merged_in_later_passes(spark):
    rng = np.random.default_rng(4)
    nodes = rng.permutation(3000).tolist()
    edges = [
        (a, b, position)
        for position, (a, b) in enumerate(zip(nodes, nodes[1:]))
        if position % 700
    ]
    edges += [(nodes[1], node, int(rng.integers(3000))) for node in nodes[2900:]]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 25)

    result_df = connected_components(
        session.createDataFrame(edges, "a long, b long, place long"), edges_per_chunk=25
    )

    roots = least_reachable(nodes, [edge[:2] for edge in edges])
    assert sorted((row.node, row.root) for row in result_df.collect()) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
