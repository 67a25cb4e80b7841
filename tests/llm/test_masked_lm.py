import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from echosift.llm import masked_lm
from echosift.llm.masked_lm import MaskedLanguageModel, TrainingConfig
from echosift.llm.spelling import Spellings
from echosift.llm.window_network import WindowNetwork
from tests.llm.corpus import (
    edge_case_rows,
    prose,
    table,
    with_clashing_columns,
    split_words,
)

TRAINING = TrainingConfig(
    phases=2, shard_bytes=40_000, targets_per_step=64, cached_words=20
)
WORD_CYCLE = [f"w{letter}{number}" for letter in "abcd" for number in range(10)]
TINY_NETWORK = WindowNetwork(side=3, embedding=2, hidden=3)


def cycle_words(start: int, length: int = 60) -> list[str]:
    return [WORD_CYCLE[(start + step) % len(WORD_CYCLE)] for step in range(length)]


ROWS = [(doc_id, " ".join(cycle_words(doc_id))) for doc_id in range(400)]


@pytest.fixture(scope="module")
def model(spark):
    return MaskedLanguageModel.train(
        with_clashing_columns(table(spark, ROWS)), TRAINING
    )


@pytest.fixture
def tiny():
    return np.random.default_rng(0).normal(
        size=len(TINY_NETWORK.initial(0))
    ), TINY_NETWORK.priors(np.arange(27.0)).astype(float)


def between(parameters: np.ndarray, priors: np.ndarray, *context: int) -> np.ndarray:
    windows = (np.insert(context, 2, token) for token in range(TINY_NETWORK.edge))
    return np.exp(
        [
            TINY_NETWORK.log_probabilities(
                TINY_NETWORK.layers(parameters), priors, window
            )[0]
            for window in windows
        ]
    )


def encode_words(words: list[str], network: WindowNetwork) -> list[int]:
    spellings = Spellings.of(pa.array(words, pa.string()))
    return spellings.tokens(spellings.hashes(), network).tolist()


def test_token_probabilities_sum_to_one_and_depend_on_left_and_right_context(tiny):
    baseline = between(*tiny, 1, 2, 3, 4)

    assert baseline.sum() == pytest.approx(1)
    assert not any(
        np.allclose(baseline, other)
        for other in (between(*tiny, 0, 2, 3, 4), between(*tiny, 1, 2, 3, 0))
    )


def test_gradient_matches_finite_differences(tiny):
    (parameters, priors), sequence = tiny, np.array(
        [1, 1, 2, 26, 27, 27, 8, 0, 1, 15, 7]
    )

    def loss(weights: np.ndarray) -> float:
        return -TINY_NETWORK.log_probabilities(
            TINY_NETWORK.layers(weights), priors, sequence
        )[sequence[2:-2] != TINY_NETWORK.edge].sum()

    *dense_grads, position_grads = TINY_NETWORK.gradient(
        TINY_NETWORK.layers(parameters), priors, sequence
    )

    numerical_grads = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    token_grads = np.eye(TINY_NETWORK.edge + 1)[sequence].T @ position_grads
    assert np.concatenate(
        [grad.ravel() for grad in (*dense_grads, token_grads)]
    ) == pytest.approx(numerical_grads, abs=1e-6)


def test_perplexity_increases_from_ordered_to_shuffled_to_gibberish(spark, model):
    ordered = cycle_words(7, 90)
    # Synthetic texts, deliberately corrupted for this test.
    texts = [
        ordered,
        random.Random(0).sample(ordered, len(ordered)),
        [f"q#{word}zz" for word in ordered],
    ]

    result = (
        model.score(table(spark, list(enumerate(map(" ".join, texts)))))
        .orderBy("doc_id")
        .collect()
    )

    ordered, shuffled, gibberish = (row.pseudo_perplexity for row in result)
    assert ordered < 2 and 20 < shuffled < gibberish


def test_scores_match_reference_implementation_for_cached_and_joined_words(spark):
    rows = [(seed, prose(seed, seed)) for seed in range(1, 40)]
    model = MaskedLanguageModel.train(
        table(spark, rows), replace(TRAINING, network=TINY_NETWORK, phases=1)
    )
    counts = Counter(split_words(" ".join(dict(rows).values())))
    layers = TINY_NETWORK.layers(model.parameters)
    token_ids = dict(zip(counts, encode_words(list(counts), TINY_NETWORK)))
    token_counts = np.bincount(
        [token_ids[word] for word in counts.elements()], minlength=27
    )

    def log_likelihood(text: str) -> float:
        total = 0.0
        padded = (
            [TINY_NETWORK.edge] * 2
            + [token_ids[word] for word in split_words(text)]
            + [TINY_NETWORK.edge] * 2
        )
        for i, word in enumerate(split_words(text)):
            target, context = token_ids[word], padded[i : i + 2] + padded[i + 3 : i + 5]
            hidden = np.tanh(
                layers.embeddings[context].ravel() @ layers.hidden_weights
                + layers.hidden_bias
            )
            for stride, logits in zip(
                (1, 3, 9), (hidden @ layers.digit_weights).reshape(3, 3)
            ):
                priors = [
                    (token_counts + 0.1)[
                        target % stride + digit * stride :: 3 * stride
                    ].sum()
                    for digit in range(3)
                ]
                odds = np.exp(logits) * priors
                total += np.log(odds[target // stride % 3] / odds.sum())
            total += np.log(
                counts[word]
                / (token_counts[target] + list(token_ids.values()).count(target) + 1)
            )
        return total

    scores = model.score(table(spark, rows)).orderBy("doc_id").collect()

    assert 0 < len(model.cached_words) <= 20 < model.word_counts.count() == len(counts)
    assert [row.log_likelihood for row in scores] == pytest.approx(
        [log_likelihood(text) for _, text in rows], rel=1e-5
    )


def test_score_covers_full_text_and_is_independent_of_other_rows(spark, model):
    rows = [*edge_case_rows(), ROWS[0]]

    result = Counter(model.score(with_clashing_columns(table(spark, rows))).collect())

    assert Counter(row[:2] for row in result.elements()) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert {row[1:] for row in result if not row.n_tokens} == {(0, 0.0, None)}
    assert (
        len(result) == len(rows) - 1
        and model.score(table(spark, rows[-1:])).first() in result
    )


def test_score_is_independent_of_position_in_batch(model):
    texts = pa.array([" ".join(cycle_words(length, length)) for length in range(100)])

    unbatched = [model._sums(texts[i : i + 1])[0].as_py() for i in range(len(texts))]

    assert model._sums(texts).to_pylist() == unbatched


def test_training_is_independent_of_row_order(spark, model):
    retrained = MaskedLanguageModel.train(
        table(spark, ROWS[::-1]).repartition(5), TRAINING
    )

    assert np.array_equal(retrained.priors, model.priors) and np.array_equal(
        retrained.parameters, model.parameters
    )


def test_word_counts_grow_with_corpus_and_disambiguate_token_collisions(spark, model):
    synthetic_words = [f"x-{number}-x" for number in range(5000)]
    tokens = encode_words(synthetic_words, model.network)
    rare, frequent, unseen, *_ = (
        word for word, token in zip(synthetic_words, tokens) if token == tokens[0]
    )
    texts = [
        " ".join(word for word in synthetic_words if word != unseen),
        f"{frequent} " * 4,
    ]

    larger_model = MaskedLanguageModel.train(
        table(spark, list(enumerate(texts))), replace(TRAINING, phases=1)
    )

    scores = (
        larger_model.score(table(spark, list(enumerate([rare, frequent, unseen]))))
        .orderBy("doc_id")
        .collect()
    )
    *seen_ratios, unseen_ratio = np.exp(
        [row.log_likelihood - scores[0].log_likelihood for row in scores]
    )
    assert seen_ratios == pytest.approx([1, 5]) and 0 < unseen_ratio < 1
    assert (model.word_counts.count(), larger_model.word_counts.count()) == (
        len(WORD_CYCLE),
        4999,
    )
    assert larger_model.parameters.shape == model.parameters.shape


def test_every_word_is_a_training_target(model):
    tokens = masked_lm._tokenize(
        pa.array(["", *dict(ROWS).values(), "last"]), model.network
    )
    batch = pa.record_batch({"shard": [0] * len(tokens), "tokens": tokens})

    (updates,) = model._changes(
        iter([batch[:7], batch[7:]]), TrainingConfig().targets_per_step, 0.01
    )

    assert set(updates["seen"].to_pylist()) == {
        sum(len(split_words(text)) for _, text in ROWS) + 1
    }


def test_task_aggregates_word_counts_across_batches_up_to_buffer_limit(monkeypatch):
    batches = [
        pa.record_batch({"text": texts})
        for texts in (["a b a", ""], [""], ["b c"], ["a"])
    ]

    def collect_counts() -> list[tuple[str, int]]:
        return sorted(
            tuple(row.values())
            for batch in masked_lm._count_words(iter(batches))
            for row in batch.to_pylist()
        )

    assert collect_counts() == [("a", 3), ("b", 2), ("c", 1)]
    monkeypatch.setattr(masked_lm, "_COUNTS_SUMMED_AT_ONCE", 3)
    assert collect_counts() == [("a", 1), ("a", 2), ("b", 2), ("c", 1)]


def test_batched_matmul_matches_probabilities_and_gradients_of_subsequences(tiny):
    layers = TINY_NETWORK.layers(tiny[0])
    priors = tiny[1]
    sequence = np.random.default_rng(1).integers(TINY_NETWORK.edge + 1, size=260)
    parts = sequence[:104], sequence[100:]

    full_grads, first_grads, second_grads = (
        TINY_NETWORK.gradient(layers, priors, tokens) for tokens in (sequence, *parts)
    )

    expected = np.concatenate(
        [TINY_NETWORK.log_probabilities(layers, priors, part) for part in parts]
    )
    assert TINY_NETWORK.log_probabilities(layers, priors, sequence) == pytest.approx(
        expected
    )
    assert all(
        full_grads[layer] == pytest.approx(first_grads[layer] + second_grads[layer])
        for layer in range(3)
    )


def test_probabilities_are_numerically_stable_with_large_weights(tiny):
    parameters, priors = (part.astype(np.float32) for part in tiny)

    probabilities = between(1000 * parameters, priors, 1, 2, 3, 4)

    assert probabilities.min() > 0 and probabilities.sum() == pytest.approx(1)


def test_network_starts_at_unigram_prior_and_stays_normalized_after_training():
    counts = np.arange(27.0)
    parameters = TINY_NETWORK.initial(0)

    trained, _ = TINY_NETWORK.descend(
        parameters, TINY_NETWORK.priors(counts), [np.array([1, 2, 5, 3, 4])] * 100, 0.02
    )

    before, after = (
        between(weights, TINY_NETWORK.priors(counts), 1, 2, 3, 4)
        for weights in (parameters, trained)
    )
    assert before == pytest.approx((counts + 0.1) / (counts + 0.1).sum(), rel=1e-5)
    assert after.sum() == pytest.approx(1, rel=1e-5) and after[5] > 0.9


@pytest.mark.parametrize(
    "rows", [[], edge_case_rows()[:3], edge_case_rows()], ids=["none", "blank", "odd"]
)
def test_trains_on_edge_case_corpora(spark, rows):
    docs = table(spark, rows)

    result = (
        MaskedLanguageModel.train(docs, TrainingConfig(phases=1)).score(docs).collect()
    )

    assert len(result) == len(rows) and all(
        -np.inf < row.log_likelihood <= 0 for row in result
    )
