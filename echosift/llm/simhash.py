"""Near-duplicate text detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

Covering LSH (Pagh, 2016) assigns each bit a non-zero binary vector of length ``radius + 1``. Each such vector ``v``
defines a mask: the bits whose vector has an odd dot product with ``v``. For any ``radius`` vectors, some ``v`` is
orthogonal to all of them, so fingerprints within the radius match under at least one mask (no false negatives).

Fingerprints are deduplicated before the search. Buckets too large for one task are split recursively on their unmasked
bits until all are small enough. Each bucket emits a spanning forest rather than every matching pair.
"""

from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import count, cycle, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    lpad,
    sort_array,
    struct,
)
from xxhash import xxh64_intdigest

from echosift.llm.batches import (
    Batches,
    bounded_slices,
    map_batches,
    apply_text_udf,
    sanitized_text,
)
from echosift.llm.decisions import select_by_keys
from echosift.llm.documents import KEY, key_columns
from echosift.llm.groups import assign_component_ids
from echosift.operators.components import find_local_roots
from echosift.operators.skew import group_join, lookup_join
from echosift.session import materialize_as_table

SHINGLE_WORDS = 3
RADIUS = 3
MAX_BUCKET = 1024
HASH_SEED = 42
BITS = 64

_BUCKET_KEY = ["mask", "bits"]
_COMPARISONS_PER_SLICE = 1 << 22


def find_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint``, ``component_id`` and a ``kept`` flag for each row.

    Fingerprints within Hamming distance ``radius`` are connected. ``component_id`` is the smallest id in the connected
    component, and that document is kept. ``max_bucket`` limits the work per task and does not affect the result.

    Texts are not truncated. Null and empty texts have fingerprint zero and are matched like any other. Duplicate rows
    are preserved. A row with a null id is assigned to its component but is not kept, and a component with only null ids
    has a null ``component_id``. Other columns are ignored, and empty input returns an empty result.
    """
    fingerprints = materialize_as_table(
        docs.select("doc_id", fingerprint(shingle_words).alias("node"))
    )
    clusters = _cluster_fingerprints(fingerprints, col("doc_id"), radius, max_bucket)
    return lookup_join(fingerprints, materialize_as_table(clusters), "node").select(
        "doc_id",
        lower(lpad(F.hex("node"), BITS // 4, "0")).alias("fingerprint"),
        "component_id",
        coalesce(col("doc_id") == col("component_id"), lit(False)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Keep exactly one row, with all columns, per `find_simhash_duplicates` component: the first by id, nulls last."""
    fingerprints = materialize_as_table(
        docs.select(*key_columns(), fingerprint(shingle_words).alias("node"))
    )
    clusters = _cluster_fingerprints(fingerprints, struct(*KEY), radius, max_bucket)
    canonical_keys = clusters.filter("first_id = component_id").select("first_id.*")
    return select_by_keys(
        docs, fingerprints.withColumn("n_rows", lit(1)), canonical_keys
    )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of ``text`` as a bigint: the bits set in more than half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` words is treated as a single shingle.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
        sanitized_text(),
    )


@cache
def covering_masks(fixed: int, radius: int) -> list[int]:
    """Return signed 64-bit masks extending ``fixed``. For any ``radius`` other bits, some mask excludes them all."""
    # Sorting unit vectors first ensures that every mask gains a bit as long as more than ``radius`` bits are free.
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [
        bit
        for bit in [*(1 << position for position in range(BITS - 1)), -1 << BITS - 1]
        if not fixed & bit
    ]
    return [
        fixed
        + sum(
            bit for bit, u in zip(free_bits, cycle(vectors)) if (u & v).bit_count() % 2
        )
        for v in vectors
    ]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.empty((len(texts), BITS), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        majority_bits[row] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _cluster_fingerprints(
    fingerprints: DataFrame, id_col: Column, radius: int, max_bucket: int
) -> DataFrame:
    if max_bucket < 1 << radius:
        raise ValueError(
            f"Buckets cannot be split below {1 << radius} fingerprints at radius {radius}."
        )
    nodes = materialize_as_table(
        fingerprints.groupBy("node").agg(F.min(id_col).alias("first_id"))
    )
    buckets = reduce(
        DataFrame.unionByName, _iter_candidate_buckets(nodes, radius, max_bucket)
    )
    edges = map_batches(
        buckets, partial(_find_spanning_links, radius=radius), "a long, b long"
    )
    return assign_component_ids(
        nodes, materialize_as_table(edges.distinct().withColumn("place", col("a")))
    )


def _iter_candidate_buckets(
    nodes: DataFrame, radius: int, max_bucket: int
) -> Iterator[DataFrame]:
    """For each split level, yield the sorted ``nodes`` of buckets with two to ``max_bucket`` fingerprints."""

    def assign_buckets(df: DataFrame) -> DataFrame:
        return map_batches(
            df,
            partial(_expand_covering_masks, radius=radius),
            "node long, mask long, bits long",
        )

    bucketed = assign_buckets(nodes.select("node", lit(0).cast("long").alias("mask")))
    while True:
        sizes = materialize_as_table(
            bucketed.groupBy(*_BUCKET_KEY).count().filter("count > 1")
        )
        members = materialize_as_table(
            group_join(bucketed, sizes, _BUCKET_KEY, "inner")
        )
        is_small = col("count") <= max_bucket
        yield members.filter(is_small).groupBy(*_BUCKET_KEY).agg(
            sort_array(collect_list("node")).alias("nodes")
        )
        if sizes.filter(~is_small).isEmpty():
            return
        # Different masks can extend to the same mask, so deduplicate to avoid counting a fingerprint twice in a bucket.
        bucketed = assign_buckets(
            members.filter(~is_small).select("node", "mask")
        ).distinct()


def _expand_covering_masks(batches: Batches, radius: int) -> Batches:
    for batch in filter(len, batches):
        parents, parent_indices = np.unique(
            batch["mask"].to_numpy(), return_inverse=True
        )
        masks = np.array(
            [covering_masks(parent, radius) for parent in parents.tolist()], np.int64
        )[parent_indices]
        nodes = np.repeat(batch["node"].to_numpy(), masks.shape[1])
        yield pa.record_batch(
            {"node": nodes, "mask": masks.ravel(), "bits": nodes & masks.ravel()}
        )


def _find_spanning_links(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        sizes = pc.list_value_length(batch["nodes"]).to_numpy().astype(np.int64)
        for chunk in bounded_slices(sizes**2, _COMPARISONS_PER_SLICE):
            members = batch["nodes"][chunk].flatten().to_numpy()
            pairs = _find_close_pairs(
                members.view(np.uint64),
                np.repeat(np.cumsum(sizes[chunk]), sizes[chunk]),
                radius,
            )
            nodes, node_indices = np.unique(members, return_inverse=True)
            roots = nodes[find_local_roots(len(nodes), *node_indices[pairs])]
            yield pa.record_batch(
                {"a": roots[roots != nodes], "b": nodes[roots != nodes]}
            )


def _find_close_pairs(
    members: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> np.ndarray:
    pairs, left = [], np.arange(len(members))
    for offset in count(1):
        left = left[left + offset < bucket_ends[left]]
        matches = left[
            np.bitwise_count(members[left] ^ members[left + offset]) <= radius
        ]
        pairs.append(np.stack([matches, matches + offset]))
        if not len(left):
            return np.concatenate(pairs, axis=1)
