import math
import struct
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from pyspark.sql.functions import length
from xxhash import xxh64_intdigest

from echosift.llm.mixing import MixTarget, draw_mixture, mix_sources
from tests.llm.corpus import edge_case_rows, table, with_clashing_columns

SOURCE_SIZES = {"web": 2400, "news": 400, None: 150, "books": 50}
SOURCES = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
ROWS = [
    (doc_id, "word " * (doc_id % 10), "aa", source)
    for doc_id, source in enumerate(SOURCES)
]
AVAILABLE_TOKENS = 5.5 * np.array(list(SOURCE_SIZES.values()))


def mixing_weights(exponent: float) -> np.ndarray:
    return AVAILABLE_TOKENS**exponent / (AVAILABLE_TOKENS**exponent).sum()


def entropy(weights: np.ndarray) -> float:
    return -(weights @ np.log(weights)) / np.log(len(weights))


def tokens_by_source(draws: list) -> np.ndarray:
    return np.array(
        [
            sum(row.n_tokens for row in draws if row.source == source)
            for source in SOURCE_SIZES
        ]
    )


@pytest.fixture(scope="module")
def draws(spark):
    return mix_sources(
        table(spark, ROWS), MixTarget(entropy=0.8, max_epochs=10)
    ).collect()


def test_exponent_meets_target_entropy_and_source_tokens_match_weights(draws):
    weights = mixing_weights(draws[0].exponent)

    assert entropy(weights) == pytest.approx(0.8, abs=1e-6)
    assert tokens_by_source(draws) == pytest.approx(
        weights * AVAILABLE_TOKENS.sum(), abs=5.5
    )


def test_sampling_matches_reference_block_shuffle(draws):
    def spark_xxhash64(*parts: bytes | str | int | None) -> int:
        encoded = (
            part.encode() if isinstance(part, str) else part
            for part in parts
            if part is not None
        )
        chunks = (
            struct.pack("<q", part) if isinstance(part, int) else part
            for part in encoded
        )
        return (
            reduce(lambda seed, chunk: xxh64_intdigest(chunk, seed), chunks, 42) + 2**63
        ) % 2**64 - 2**63

    def build_sort_key(
        epoch: int, doc_id: int, text: str, _: str, source: str | None
    ) -> tuple:
        seed = struct.pack("<i", MixTarget.seed)
        key = (doc_id, spark_xxhash64(text))
        block = spark_xxhash64(seed, *key) % math.ceil(SOURCE_SIZES[source] ** 0.5)
        return (
            epoch,
            spark_xxhash64(seed, source, epoch, block),
            spark_xxhash64(seed, epoch, *key),
            doc_id,
            len(text.split()) + 1,
        )

    expected = set()
    for source, weight in zip(SOURCE_SIZES, mixing_weights(draws[0].exponent)):
        remaining_tokens = round(weight * AVAILABLE_TOKENS.sum())
        sort_keys = (
            build_sort_key(epoch, *row)
            for epoch in range(10)
            for row in ROWS
            if row[3] == source
        )
        for epoch, *_, doc_id, tokens in sorted(sort_keys):
            if tokens / 2 <= remaining_tokens:
                expected.add((doc_id, epoch))
            remaining_tokens -= tokens

    assert {(row.doc_id, row.epoch) for row in draws} == expected


def test_no_document_repeats_until_its_source_is_exhausted(draws):
    sample_counts = Counter(row.doc_id for row in draws)
    for source in SOURCE_SIZES:
        counts_in_source = {sample_counts[row[0]] for row in ROWS if row[3] == source}

        assert max(counts_in_source) - min(counts_in_source) <= 1
    assert len({(row.doc_id, row.epoch) for row in draws}) == len(draws)


def test_sources_are_interleaved_by_weight_and_reshuffled_each_epoch(draws):
    slice_tokens = tokens_by_source([row for row in draws if 0.4 <= row.position < 0.6])
    books = sorted(
        (row for row in draws if row.source == "books"), key=lambda row: row.position
    )
    first, second = (
        [row.doc_id for row in books if row.epoch == epoch] for epoch in (0, 1)
    )

    assert slice_tokens / slice_tokens.sum() == pytest.approx(
        mixing_weights(draws[0].exponent), abs=0.005
    )
    assert first != second and sorted(first) == sorted(second)


def test_mixing_is_independent_of_row_order_and_uses_no_python_udfs(spark, draws):
    result = mix_sources(
        table(spark, ROWS[::-1]).repartition(5), MixTarget(entropy=0.8, max_epochs=10)
    )

    assert Counter(result.collect()) == Counter(draws)
    assert "Python" not in result._jdf.queryExecution().optimizedPlan().toString()


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    draws = mix_sources(
        table(spark, ROWS), MixTarget(entropy=1, max_epochs=2, budget=0.5)
    ).collect()

    assert (tokens_by_source(draws) / AVAILABLE_TOKENS).max() == pytest.approx(
        2, abs=0.02
    )
    assert max(Counter(row.doc_id for row in draws).values()) == 2
    assert tokens_by_source(draws).sum() == pytest.approx(
        AVAILABLE_TOKENS.sum() / 2, abs=20
    )


def test_corpus_meeting_target_is_fully_sampled_including_edge_case_rows(spark):
    docs = with_clashing_columns(table(spark, edge_case_rows()))

    result = draw_mixture(docs, MixTarget(entropy=0), tokens=length("text"))

    assert result.columns == docs.columns and Counter(result.collect()) == Counter(
        set(docs.collect())
    )


def test_empty_input_returns_no_rows_and_infeasible_budget_raises(spark):
    assert mix_sources(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="budget"):
        MixTarget(max_epochs=1, budget=2)
