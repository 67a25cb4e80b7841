from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from echosift.llm.bottom_k import (
    BottomK,
    fingerprint_documents,
    from_fingerprint,
    merge_fingerprints,
    to_fingerprint,
)
from tests.compare import physical_plan
from tests.llm.corpus import (
    frame,
    edge_case_rows,
    prose,
    table,
    with_clashing_columns,
    split_words,
)


def shingles(text: str | None) -> set[str]:
    words = split_words(text)
    return {
        " ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {""}


def compute_fingerprint(shingle_set: set[str], k: int = 128) -> str:
    hashes = sorted(
        xxh64_intdigest(shingle.encode(), 42) >> 1 for shingle in shingle_set
    )
    return "".join(f"{value:016x}" for value in hashes[:k])


def compare_pairs(spark, pairs: list[tuple]) -> list[tuple]:
    sketcher = BottomK()
    texts = frame(spark, pairs, "a string, b string")
    sketches = texts.select(
        *(sketcher.sketch(texts[name]).alias(name) for name in "ab")
    )
    return sketches.select(
        sketcher.resemblance(sketches.a, sketches.b),
        sketcher.containment(sketches.a, sketches.b),
    ).collect()


@pytest.mark.parametrize(
    "sketcher",
    [BottomK(), BottomK(k=4, shingles_per_part=3)],
    ids=["usual", "tiny parts"],
)
def test_fingerprints_match_brute_force(spark, sketcher):
    rows = [
        *(
            (length, prose(length, length))
            for length in (1, 4, 5, 6, 131, 132, 133, 1028, 1029)
        ),
        *edge_case_rows(),
    ]
    rows.append((0, "over and over " * 900))

    result = fingerprint_documents(
        with_clashing_columns(table(spark, rows)), sketcher
    ).collect()

    expected = Counter(
        (row[0], compute_fingerprint(shingles(row[1]), sketcher.k)) for row in rows
    )
    assert Counter(row[:2] for row in result) == expected


def test_similarity_and_cardinality_are_exact_for_short_texts(spark):
    pairs = [
        (prose(1, 100), prose(1, 60) + " " + prose(2, 60)),
        (prose(1, 30), prose(1, 90)),
        ("a b", "a  b\n"),
    ]

    counts = fingerprint_documents(
        table(spark, [(0, first) for first, _ in pairs])
    ).collect()

    shingle_sets = [tuple(map(shingles, pair)) for pair in pairs]
    assert compare_pairs(spark, pairs) == [
        (len(a & b) / len(a | b), len(a & b) / len(a)) for a, b in shingle_sets
    ]
    assert [row.distinct_shingles for row in counts] == [
        len(a) for a, _ in shingle_sets
    ]


def test_long_text_estimates_are_unbiased_and_within_sketch_error_bound(spark):
    pairs = [
        (prose(seed, 1500), prose(seed, 900) + " " + prose(-seed, 1500))
        for seed in range(1, 61)
    ]

    counts = fingerprint_documents(
        table(spark, [(0, first) for first, _ in pairs])
    ).collect()

    shingle_sets = [tuple(map(shingles, pair)) for pair in pairs]
    errors = np.subtract(
        compare_pairs(spark, pairs),
        [(len(a & b) / len(a | b), len(a & b) / len(a)) for a, b in shingle_sets],
    )
    errors = np.column_stack(
        [
            errors,
            [
                row.distinct_shingles / len(a) - 1
                for row, (a, _) in zip(counts, shingle_sets)
            ],
        ]
    )
    assert (np.abs(errors.mean(axis=0)) < 0.025).all() and (
        errors.std(axis=0) < 1.2 * 128**-0.5
    ).all()


def test_similarity_handles_empty_texts_and_large_length_differences(spark):
    pairs = [(None, " "), ("", "word"), ("word", None), ("word", prose(1, 20_000))]

    assert compare_pairs(spark, pairs) == [
        (1.0, 1.0),
        (0.0, 1.0),
        (0.0, 0.0),
        (0.0, None),
    ]


def test_merged_fingerprints_match_union_of_group_shingles(spark):
    documents = [("hot", prose(seed % 40)) for seed in range(300)] + [
        (None, "a b"),
        (None, "c"),
        ("blank", ""),
    ]
    fingerprints = [
        (source, compute_fingerprint(shingles(text))) for source, text in documents
    ] + [("hot", None)]

    merged = merge_fingerprints(
        frame(spark, fingerprints, "hash string, fingerprint string"), ["hash"]
    )

    unions = {
        key: set().union(
            *(shingles(text) for source, text in documents if source == key)
        )
        for key in dict(documents)
    }
    assert {row.hash: row.fingerprint for row in merged.collect()} == {
        key: compute_fingerprint(shingle_set) for key, shingle_set in unions.items()
    }


def test_overlapping_halves_merge_to_full_sketch_and_fingerprint_round_trips(spark):
    sketcher = BottomK()
    words = split_words(prose(7, 700))
    texts = frame(
        spark,
        [tuple(map(" ".join, (words[:304], words[300:], words)))],
        "a string, b string, c string",
    )
    first_sketch, second_sketch, full_sketch = (
        sketcher.sketch(col(name)) for name in "abc"
    )

    merged, round_tripped, expected = texts.select(
        sketcher.merge(first_sketch, second_sketch),
        from_fingerprint(to_fingerprint(full_sketch)),
        full_sketch,
    ).first()

    assert merged == round_tripped == expected and len(expected) == 128


def test_fingerprinting_avoids_python_udfs_and_shuffles_and_handles_empty_input(spark):
    plan = physical_plan(fingerprint_documents(table(spark, [(1, "a")])))
    empty_result = fingerprint_documents(table(spark, []))

    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert (
        empty_result.collect()
        == merge_fingerprints(empty_result, ["doc_id"]).collect()
        == []
    )
