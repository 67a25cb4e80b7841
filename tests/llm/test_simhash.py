import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from echosift.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_simhash_duplicates,
)
from tests.llm.corpus import (
    connected_components,
    edge_case_rows,
    prose,
    table,
    with_clashing_columns,
    split_words,
)


def simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force(rows: list[tuple], radius: int = 3) -> Counter:
    hashes = [simhash(row[1]) for row in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= radius
    ]
    labels = connected_components(len(rows), edges)
    min_ids = {}
    for doc_id, label in sorted(
        (row[0], label) for row, label in zip(rows, labels) if row[0] is not None
    ):
        min_ids.setdefault(label, doc_id)
    return Counter(
        (row[0], f"{value:016x}", min_ids.get(label))
        for row, value, label in zip(rows, hashes, labels)
    )


def near_duplicates() -> list[tuple]:
    rng = random.Random(0)
    texts = [prose(seed) for seed in range(100, 120)] + ["One", "one", "ONE two", "É é"]
    for seed, n_variants in enumerate((150, 20, 2)):
        for variant in range(n_variants):
            words = prose(seed, 400).split()
            words[rng.randrange(400)] = f"edit{variant}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_masks_cover_any_three_bit_difference_at_every_level():
    fixed_mask = 0
    for _ in range(3):
        masks = covering_masks(fixed_mask, 3)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]

        assert len(masks) == 15 and all(
            mask & fixed_mask == fixed_mask != mask for mask in masks
        )
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, 3)
        )
        fixed_mask = masks[5]


@pytest.mark.parametrize("radius, max_bucket", [(3, 1024), (3, 8), (1, 2)])
def test_matches_brute_force_regardless_of_bucket_size(spark, radius, max_bucket):
    rows = near_duplicates() + edge_case_rows()[:3] + edge_case_rows()[4:]
    docs = with_clashing_columns(table(spark, rows))

    result = find_simhash_duplicates(
        docs, radius=radius, max_bucket=max_bucket
    ).collect()

    assert Counter(row[:3] for row in result) == brute_force(rows, radius)
    assert len({row.component_id for row in result}) < len(
        {row.fingerprint for row in result}
    )


def test_keeps_one_row_per_duplicate_cluster(spark):
    docs = with_clashing_columns(
        table(spark, [*edge_case_rows(), (2, prose(1).upper()), (1, prose(1))])
    )

    result = drop_near_duplicates(docs)

    assert result.columns == docs.columns
    assert Counter(row.doc_id for row in result.collect()) == Counter(
        [1, 9000, 9003, 9004, 9005, 9005, None, -9008]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_simhash_duplicates(table(spark, [])).collect() == []
