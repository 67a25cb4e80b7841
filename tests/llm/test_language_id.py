from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
import regex

from echosift.llm.language_id import LanguageIdentifier, TrainingConfig, subword_buckets
from tests.llm.corpus import edge_case_rows, prose, table, with_clashing_columns

TRAINING = TrainingConfig(max_documents=120, bucket_bits=14)
LABELLED_DOCS = [
    (seed, prose(seed, 40, lang), lang)
    for seed, lang in enumerate(["aa"] * 300 + ["bb"] * 40)
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageIdentifier.train(
        with_clashing_columns(table(spark, LABELLED_DOCS + edge_case_rows())), TRAINING
    )


def identify_languages(spark, model, texts):
    return (
        model.identify(table(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    )


def test_short_unseen_texts_are_identified_and_scores_are_calibrated(spark, model):
    languages = ["aa", "bb"] * 200

    result = identify_languages(
        spark,
        model,
        [prose(1000 + seed, 2, lang) for seed, lang in enumerate(languages)],
    )

    accuracy = np.mean([row.lang_pred == lang for row, lang in zip(result, languages)])
    assert accuracy >= 0.97 and np.mean([row.score for row in result]) == pytest.approx(
        accuracy, abs=0.03
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    (prediction,) = identify_languages(
        spark, model, [prose(1, 15_000) + " " + prose(1, 60_000, "bb")]
    )

    assert prediction.lang_pred == "bb" and prediction.accepted


def test_trains_on_every_word_of_sampled_text(spark):
    rows = [
        (1, prose(1, 3000) + " щука" * 5, "aa"),
        (2, prose(2, 3000, "bb") + " ζώο" * 5, "bb"),
    ]

    model = LanguageIdentifier.train(
        table(spark, rows), TrainingConfig(excerpts=0, min_steps=50)
    )

    assert [
        row.lang_pred for row in identify_languages(spark, model, ["щука", "ζώο"])
    ] == ["aa", "bb"]
    for _, text, _ in rows:
        assert all(
            model.embeddings[buckets].any(axis=1).all()
            for buckets in subword_buckets(text, 18)
        )


def test_predictions_match_reference_implementation_including_duplicate_rows(
    spark, model
):
    def hash_subword(subword: str) -> int:
        state = 2654435769
        for char in subword:
            state = (state ^ ord(char)) * 16777619 % 2**32
        return state * 2654435769 % 2**32 >> 32 - TRAINING.bucket_bits

    def predict(text: str) -> tuple[str, float]:
        padded = [
            f"\0{word}\0" for word in regex.findall(r"[\p{L}\p{M}]+", text.lower())
        ]
        ngrams = [
            word[i : i + size]
            for word in padded
            for size in range(1, 5)
            for i in range(len(word) - size + 1)
        ]
        buckets = [hash_subword(ngram) for ngram in ngrams if ngram != "\0"]
        n_known = model.known[buckets].sum()
        logits = model.embeddings[buckets].mean(axis=0) @ model.weights
        odds = np.exp(
            (logits - logits.max())
            * model.sharpness
            * n_known
            / (n_known + model.half_evidence)
        )
        return model.languages[odds.argmax()], pytest.approx(1 / odds.sum(), abs=1e-5)

    rows = list(enumerate(["Th", "er, Ü", "zu on", "quay 12", prose(7, 30, "bb")])) * 2

    result = sorted(model.identify(with_clashing_columns(table(spark, rows))).collect())

    assert [row[:3] for row in result] == [
        (doc_id, *predict(text)) for doc_id, text in sorted(rows)
    ]
    assert set(Counter(result).values()) == {2}


def test_tie_resolves_to_first_language(spark, model):
    zero_weight_model = replace(model, weights=np.zeros_like(model.weights))

    assert identify_languages(spark, zero_weight_model, [prose(1, 20, "bb")])[0][
        1:3
    ] == ("aa", 0.5)


def test_unknown_languages_are_rejected_and_non_alphabetic_texts_are_undetermined(
    spark, model
):
    result = identify_languages(
        spark,
        model,
        ["это другой язык", "jaki piękny dzień mamy dzisiaj", None, "", "12 + 3 ́"],
    )

    assert all(row.lang_pred in ("aa", "bb") and not row.accepted for row in result[:2])
    assert {row[1:] for row in result[2:]} == {("und", 0.0, False)}


def test_training_is_independent_of_row_order(spark, model):
    retrained = LanguageIdentifier.train(
        table(spark, edge_case_rows() + LABELLED_DOCS[::-1]).repartition(5), TRAINING
    )

    assert (
        np.array_equal(retrained.embeddings, model.embeddings)
        and retrained.min_score == model.min_score
    )


def test_subwords_respect_word_boundaries_when_long_text_is_chunked():
    (word_buckets,) = subword_buckets("Abc", 20)
    text_buckets = np.concatenate(list(subword_buckets("abc, " * 30_000, 20)))

    assert len(set(word_buckets)) == 3 + 4 + 3 + 2 and np.array_equal(
        text_buckets, np.tile(word_buckets, 30_000)
    )


@pytest.mark.parametrize(
    "rows, expected",
    [([], "und"), ([(1, "some words", None)], "und"), (LABELLED_DOCS[-1:], "bb")],
)
def test_handles_empty_or_minimal_training_data(spark, rows, expected):
    model = LanguageIdentifier.train(table(spark, rows), TRAINING)

    assert (
        identify_languages(spark, model, ["other words"])[0].lang_pred == expected
        and identify_languages(spark, model, []) == []
    )
