import random
import re
import unicodedata
from collections import Counter
from statistics import median_low

import numpy as np
import pytest

from echosift.llm.floods import find_duplicate_clusters
from echosift.llm.quality import (
    QualityRules,
    assess_quality,
    drop_low_quality,
    fit_references,
    jensen_shannon,
)
from echosift.llm.text import CHARACTER_CLASSES
from tests.llm.corpus import (
    edge_case_rows,
    prose,
    table,
    with_clashing_columns,
    split_words,
)

CLEAN_DOCS = [
    (seed, prose(seed, 60 + 5 * seed, lang), lang)
    for seed, lang in enumerate(["aa", "bb"] * 20)
]
# Synthetic, deliberately corrupted texts.
JUNK_DOCS = {
    100: prose(100).replace(" ", "$$$ "),
    101: prose(101).upper(),
    102: " ".join(word for word in split_words(prose(102, 400)) if len(word) > 5),
    103: " ".join(str(number**2) for number in range(100)),
    104: "buy now today " * 40,
    105: prose(105, 49),
}


def base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeats = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 100 * repeats > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
        failed,
    )


def test_base_counts_match_brute_force(spark):
    half_repeated = " ".join([*"abcdefghijklmno" * 2, *map(str, range(30))])
    edge_cases = [
        "a a a a",
        "a b",
        "c a b",
        "x\nx\nx\r\n \n \n<é>|",
        half_repeated,
        half_repeated.removesuffix(" 29"),
    ]
    rows = [
        *CLEAN_DOCS,
        *JUNK_DOCS.items(),
        *enumerate(edge_cases, 200),
        *edge_case_rows(),
    ]

    result = assess_quality(with_clashing_columns(table(spark, rows))).collect()

    assert Counter(row[:7] for row in result) == Counter(
        (row[0], *base_counts(row[1])) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in result)


def test_drops_only_junk_regardless_of_declared_language(spark):
    # The key is a dummy value.
    text_with_key = prose(53, 55) + " token = 0123456789012345678901234567890123456789"
    edge_cases = [
        (50, prose(50), "bb"),
        (51, prose(51, lang="bb"), None),
        (52, prose(52), "cc"),
        (53, text_with_key),
    ]
    docs = with_clashing_columns(
        table(spark, [*CLEAN_DOCS, *JUNK_DOCS.items(), *edge_cases])
    )

    filtered_df = drop_low_quality(docs)

    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        row[0] for row in CLEAN_DOCS + edge_cases
    ]


def test_drops_only_junk_with_rare_miscased_or_empty_language(spark):
    uncased = prose(60, 300).translate(
        {letter: 0x5D0 + letter % 27 for letter in range(ord("a"), ord("z") + 1)}
    )
    rare = [(300 + seed, prose(seed, 60)[::-1], "dd") for seed in range(17)]
    clean = [
        *CLEAN_DOCS,
        *rare,
        (60, uncased, "he"),
        (61, prose(61), "AA"),
        (62, prose(62), ""),
        (63, prose(63), "ee"),
    ]
    junk = [
        (100 + i, prose(i).replace(" ", "$$$ "), lang)
        for i, lang in enumerate(["dd", "AA", "", "lone"])
    ]
    junk += [
        (110, JUNK_DOCS[101], "shouted"),
        (111, JUNK_DOCS[103], "digits"),
        (112, JUNK_DOCS[102], " Aa"),
    ]

    result = assess_quality(table(spark, clean + junk)).collect()

    assert {row.doc_id for row in result if row.kept} == {row[0] for row in clean}
    assert not any(
        row.base_failed or row.class_distance is None or row.word_distance is None
        for row in result
    )


def test_references_distances_and_kept_flags_match_brute_force(spark):
    rows = [
        *CLEAN_DOCS,
        *((doc_id, JUNK_DOCS[doc_id], "aa") for doc_id in range(100, 104)),
    ]

    def class_freqs(text: str) -> np.ndarray:
        category_counts = Counter(map(unicodedata.category, text))
        return np.array(
            [
                sum(category_counts[c] for c in names)
                for names in CHARACTER_CLASSES.values()
            ]
        ) / len(text)

    def word_freqs(counts: Counter, vocab: list[str]) -> np.ndarray:
        vocab_counts = [counts[word] for word in vocab]
        return (
            np.array([*vocab_counts, counts.total() - sum(vocab_counts)])
            / counts.total()
        )

    def distance(p: np.ndarray, q: np.ndarray) -> float:
        return (
            sum(
                a * np.log2(2 * a / (x + y)) / 2
                for x, y in zip(p, q)
                for a in (x, y)
                if a
            )
            ** 0.5
        )

    refs = {}
    vocabs = {}
    n_docs = Counter(row[2] for row in rows)
    for lang in n_docs:
        texts = [text for _, text, doc_lang in rows if doc_lang == lang]
        counts = Counter(split_words(" ".join(texts)))
        vocabs[lang] = sorted(counts, key=lambda word: (-counts[word], word))[:24]
        medians = np.array(
            [
                median_low(bins)
                for bins in zip(*(np.rint(250 * class_freqs(text)) for text in texts))
            ]
        )
        refs[lang] = np.concatenate(
            [medians / medians.sum(), word_freqs(counts, vocabs[lang])]
        )
    prior = sum(n_docs[lang] * refs[lang] for lang in n_docs) / n_docs.total()

    for (_, text, lang), row in zip(
        rows,
        assess_quality(table(spark, rows)).orderBy("doc_id").collect(),
        strict=True,
    ):
        class_ref, word_ref = np.split(
            (n_docs[lang] * refs[lang] + 20 * prior) / (n_docs[lang] + 20), [9]
        )
        expected = distance(class_freqs(text), class_ref), distance(
            word_freqs(Counter(split_words(text)), vocabs[lang]), word_ref
        )
        thresholds = 0.16**2 + (2 / np.log(2) + 40) / len(
            text
        ), 0.22**2 + 6 / np.log(2) / len(split_words(text))
        assert (row.class_distance, row.word_distance) == pytest.approx(expected)
        assert row.kept == all(np.square(expected) <= thresholds)


def test_exact_duplicate_junk_does_not_skew_reference(spark):
    docs = table(
        spark, [*CLEAN_DOCS, *((doc_id, JUNK_DOCS[100]) for doc_id in range(100, 300))]
    )

    assert sorted(row.doc_id for row in drop_low_quality(docs).collect()) == [
        row[0] for row in CLEAN_DOCS
    ]


@pytest.mark.parametrize("edits", [0, 2])
def test_near_duplicates_with_null_ids_do_not_skew_reference(spark, edits):
    # A synthetic advertisement.
    rng = random.Random(edits)
    spam = rng.choices(
        [f"offer{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"], k=300
    )

    def make_near_duplicate(variant: int) -> str:
        edit_positions = rng.sample(range(len(spam)), edits)
        return " ".join(
            f"town{variant}" if i in edit_positions else word
            for i, word in enumerate(spam)
        )

    docs = table(
        spark,
        [
            *CLEAN_DOCS,
            *((None, make_near_duplicate(variant)) for variant in range(200)),
        ],
    )

    assert Counter(row.doc_id for row in drop_low_quality(docs).collect()) == Counter(
        row[0] for row in CLEAN_DOCS
    )


def test_duplicate_cluster_threshold_is_relative_to_language_size(spark):
    aa_rows = [(seed, prose(seed), "aa") for seed in [*range(500), 0, 0, *[1] * 20]]
    bb_rows = [(seed, prose(seed, lang="bb"), "bb") for seed in [*range(20), 0, 0]]

    clusters = find_duplicate_clusters(
        table(spark, [*aa_rows, *bb_rows, *[(0, "too short", "cc")] * 5]),
        max_languages=3,
    )

    assert {(lang, size) for (lang, _), size in clusters.items()} == {
        ("aa", 21),
        ("bb", 3),
    }


def test_trusted_references_keep_texts_too_short_to_assess(spark):
    references = fit_references(table(spark, CLEAN_DOCS))
    docs = table(spark, [(1, "$$$ 123 !!!"), (2, JUNK_DOCS[100])]).drop("lang")

    result = (
        assess_quality(docs, references, QualityRules(min_words=1))
        .orderBy("doc_id")
        .collect()
    )

    assert {"the", "of", "and"} <= set(references["aa"].common_words[:10]) and sorted(
        references
    ) == ["aa", "bb"]
    assert [row.kept for row in result] == [True, False] and result[
        0
    ].class_distance > result[1].class_distance


def test_jensen_shannon_matches_known_values():
    distances = jensen_shannon(np.array([[7, 0], [0, 7], [3, 3]]), np.array([1.0, 0.0]))

    assert distances == pytest.approx([0, 1, 0.5579230], abs=1e-6)


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(table(spark, [])).collect() == []
