"""Language identification with averaged embeddings of hashed subwords and a linear softmax (Joulin et al., 2017).

The classifier is trained by stochastic gradient descent on the full texts of a bounded sample, and inference runs on
full texts in Spark tasks. A holdout set is used for calibration: to scale the logits by the number of known subwords
in a text, and to choose the minimum score and minimum fraction of known subwords required to accept a prediction.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import regex
from numpy.random import Generator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    create_map,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from xxhash import xxh64_intdigest

from echosift.llm.batches import (
    pack_binary,
    apply_text_udf,
    sanitized_text,
    to_struct_array,
)
from echosift.llm.learning import log_probability, loss_gradient, softmax
from echosift.llm.model_files import load_model, save_model
from echosift.llm.text import CLASS_CODES, character_classes, code_points
from echosift.session import materialize_as_table

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_MODEL_KIND = "language_identifier"
_MAX_SUBWORD_CHARS = 4
_CHUNK_CHARS = 1 << 16
# Excerpt lengths in subwords, from one short word to a sentence, so the model also trains on short texts.
_EXCERPT_WIDTHS = (8, 16, 32, 64, 128, 256)
_EXAMPLES_PER_STEP = 32
_CALIBRATION_EVERY = 5
_DOCUMENTS_PER_BATCH = 1000
# The rarest subwords, which together make up this fraction of the sample, are treated as unknown.
_UNKNOWN_SHARE = 0.001
# The 32-bit FNV prime, and 2**32 divided by the golden ratio.
_HASH_PRIME = np.uint32(16777619)
_HASH_SPREAD = np.uint32(2654435769)
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]{0,63}")


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the classifier.

    At most ``max_documents`` are sampled, with an equal quota per language. Spark tasks count all subwords of each
    document, and the model trains on the counts one batch at a time. ``excerpts`` is the number of short excerpts
    taken from each document as additional examples.
    """

    max_documents: int = 20_000
    bucket_bits: int = 18
    dimensions: int = 16
    excerpts: int = 5
    min_steps: int = 1000
    learning_rate: float = 1.0
    target_precision: float = 0.99
    seed: int = 42


class _Example(NamedTuple):
    """A training example: a text's language index, its distinct subword buckets with their counts, and an excerpt."""

    label: int
    buckets: np.ndarray
    counts: np.ndarray
    excerpt: np.ndarray

    def cut(self, start: int, width: int) -> Self:
        """Return a new example built from a slice of the excerpt."""
        return self._replace(
            buckets=self.excerpt[start : start + width], counts=np.ones(width, np.int32)
        )


class _Sample(NamedTuple):
    """A materialized table of examples, split into ``lots`` bounded batches that are collected one at a time."""

    languages: list[str]
    table: DataFrame
    lots: int

    def fetch(self, batch_id: int, held_back: bool) -> list[_Example]:
        """Collect the training or holdout examples of a batch in a deterministic order."""
        rows = (
            self.table.filter(F.col("part") == 2 * batch_id + held_back)
            .toArrow()
            .sort_by("draw")
            .to_pylist()
        )
        arrays = (
            tuple(np.frombuffer(row[name], np.int32) for name in _Example._fields[1:])
            for row in rows
        )
        return [
            _Example(self.languages.index(row["lang"]), *features)
            for row, features in zip(rows, arrays)
        ]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained classifier. Its size depends only on `TrainingConfig` and on the number of languages."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    known: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 1.0
    min_score: float = 0.5
    min_known_share: float = 0.0

    @classmethod
    def train(cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()) -> Self:
        """Train on ``text`` and ``lang``, skipping duplicate texts and rows with no language or no letters.

        Sampling is based on a hash of the text, so the result does not depend on row order or on the cluster.
        """
        sample = _build_training_sample(docs, config)
        rng = np.random.default_rng(config.seed)
        embeddings = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
        weights = rng.normal(0, 1, (config.dimensions, len(sample.languages))).astype(
            np.float32
        )
        bucket_freqs = np.zeros(len(embeddings))
        model = cls(sample.languages, embeddings, weights, bucket_freqs > 0)
        for batch_id in range(sample.lots):
            examples = sample.fetch(batch_id, held_back=False)
            model._descend(
                examples,
                config,
                rng,
                (1 - batch_id / sample.lots, 1 - (batch_id + 1) / sample.lots),
            )
            for example in examples:
                bucket_freqs[example.buckets] += example.counts / example.counts.sum()
        sorted_freqs = np.sort(bucket_freqs)
        min_freq = sorted_freqs[
            sorted_freqs.cumsum().searchsorted(_UNKNOWN_SHARE * sorted_freqs.sum())
        ]
        return replace(
            model, known=(bucket_freqs >= min_freq) & (bucket_freqs > 0)
        )._calibrated(sample, config)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a classifier written by `save` from the directory ``path``."""
        return cls(**load_model(spark, path, _MODEL_KIND))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier and its calibration to the directory ``path``."""
        save_model(spark, path, _MODEL_KIND, vars(self))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, predicted language ``lang_pred``, probability ``score`` and ``accepted`` flag.

        Predictions use the full text and nothing else. A prediction that is not accepted means "some other language,
        or too little text to tell". Null texts and texts without letters get ``und`` with a score of 0, as do all
        texts if there was no training data. Ties are broken by language name. Duplicate rows get identical results,
        other columns are ignored, and empty input produces empty output.
        """
        prediction = apply_text_udf(
            self._answer,
            "lang_pred string, score double, accepted boolean",
            sanitized_text(),
        )
        return docs.select("doc_id", prediction.alias("answer")).select(
            "doc_id", "answer.*"
        )

    def _descend(
        self,
        batch: list[_Example],
        config: TrainingConfig,
        rng: Generator,
        decay: tuple[float, float],
    ) -> None:
        """Run mini-batch SGD on full examples and then their excerpts, adding epochs as needed for ``min_steps``."""
        splits = max(math.ceil(len(batch) / _EXAMPLES_PER_STEP), 1)
        epochs = math.ceil(
            config.min_steps * (decay[0] - decay[1]) / (splits * (1 + config.excerpts))
        )
        minibatches = [
            part
            for _ in range(max(epochs, 1))
            for part in np.array_split(rng.permutation(len(batch)), splits)
        ]
        for indices, lr_scale in zip(
            filter(len, minibatches),
            np.linspace(*decay, len(minibatches), endpoint=False),
        ):
            examples, rate = [
                batch[i] for i in indices
            ], config.learning_rate * lr_scale
            self._step(examples, rate)
            for width in rng.choice(_EXCERPT_WIDTHS, config.excerpts):
                start = rng.integers(_EXCERPT_WIDTHS[-1] - width + 1)
                self._step([example.cut(start, width) for example in examples], rate)

    def _step(self, examples: list[_Example], rate: float) -> None:
        labels, buckets, counts, _ = zip(*examples)
        bucket_ids, inverse = np.unique(np.concatenate(buckets), return_inverse=True)
        flat_idx = (
            np.repeat(np.arange(len(labels)) * len(bucket_ids), list(map(len, buckets)))
            + inverse
        )
        freqs = np.bincount(
            flat_idx, np.concatenate(counts), len(labels) * len(bucket_ids)
        ).reshape(len(labels), -1)
        freqs = (freqs / freqs.sum(axis=1, keepdims=True)).astype(np.float32)
        hidden = freqs @ self.embeddings[bucket_ids]
        grad_logits = loss_gradient(hidden @ self.weights, np.array(labels))
        self.embeddings[bucket_ids] -= freqs.T @ (
            grad_logits @ self.weights.T * np.float32(rate * len(labels))
        )
        self.weights[:] -= rate / _EXAMPLES_PER_STEP * hidden.T @ grad_logits

    def _calibrated(self, sample: _Sample, config: TrainingConfig) -> Self:
        holdout_stats = [
            (
                label,
                counts @ self.embeddings[buckets] / counts.sum(),
                counts @ self.known[buckets],
                counts.sum(),
            )
            for batch_id in range(sample.lots)
            for example in sample.fetch(batch_id, held_back=True)
            for label, buckets, counts, _ in (
                example,
                *(example.cut(0, width) for width in _EXCERPT_WIDTHS),
            )
        ]
        if not holdout_stats:
            return self
        labels, hidden, known, total = map(np.array, zip(*holdout_stats))
        grid = product(np.geomspace(0.25, 64, 17), np.geomspace(1, 256, 9))
        model = max(
            (
                replace(self, sharpness=sharpness, half_evidence=half_evidence)
                for sharpness, half_evidence in grid
            ),
            key=lambda candidate: log_probability(
                candidate._logits(hidden, known), labels
            ).sum(),
        )
        probabilities = softmax(model._logits(hidden, known))
        order = np.argsort(-probabilities.max(axis=1), kind="stable")
        precision = np.cumsum(
            probabilities.argmax(axis=1)[order] == labels[order]
        ) / np.arange(1, len(labels) + 1)
        min_score = probabilities.max(axis=1)[order][
            precision >= config.target_precision
        ].min(initial=1)
        # Allow an out-of-vocabulary rate of up to twice the holdout set's 99th percentile, plus 0.1.
        oov_p99 = np.quantile((1 - known / total)[total >= _EXCERPT_WIDTHS[-1]], 0.99)
        return replace(
            model,
            min_score=max(min_score, self.min_score),
            min_known_share=max(0.9 - 2 * oov_p99, 0),
        )

    def _logits(self, hidden: np.ndarray, known: np.ndarray) -> np.ndarray:
        return (
            hidden.astype(float)
            @ self.weights
            * (self.sharpness * known / (known + self.half_evidence))[:, None]
        )

    def _answer(self, texts: pa.Array) -> pa.StructArray:
        sums, (known, total) = np.zeros((len(texts), len(self.weights))), np.zeros(
            (2, len(texts))
        )
        for row, text in enumerate(texts.to_pylist() if self.languages else ()):
            for buckets in subword_buckets(text, len(self.embeddings).bit_length() - 1):
                sums[row] += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                    buckets, axis=0
                )
                known[row] += np.count_nonzero(self.known.take(buckets))
                total[row] += len(buckets)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = total > 0
        if has_letters.any():
            probabilities = softmax(
                self._logits(
                    sums[has_letters] / total[has_letters, None], known[has_letters]
                )
            )
            predictions[has_letters] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)
            ]
            scores[has_letters] = probabilities.max(axis=1).round(9)
        accepted = (scores >= self.min_score) & (known > self.min_known_share * total)
        return to_struct_array(
            lang_pred=pa.array(predictions, pa.string()),
            score=scores,
            accepted=accepted,
        )


def subword_buckets(text: str, bits: int) -> Iterator[np.ndarray]:
    """Yield the hashed character 1- to 4-grams of each lowercased word, including its boundaries, in text order.

    Long texts are yielded in several chunks. A text without letters yields nothing.
    """
    points = code_points(f" {text.lower()}{' ' * _MAX_SUBWORD_CHARS}")
    classes = character_classes(points)
    if classes.min() > CLASS_CODES["uncased"]:
        return
    for start in range(0, len(points) - _MAX_SUBWORD_CHARS, _CHUNK_CHARS):
        chunk = slice(start, start + _CHUNK_CHARS + _MAX_SUBWORD_CHARS)
        in_word = classes[chunk] <= CLASS_CODES["mark"]
        letters, size = points[chunk] * in_word, len(in_word) - _MAX_SUBWORD_CHARS
        hashes = np.empty((size, _MAX_SUBWORD_CHARS), np.uint32)
        hash_state = _HASH_SPREAD
        for length in range(_MAX_SUBWORD_CHARS):
            hashes[:, length] = hash_state = (
                hash_state ^ letters[length : length + size]
            ) * _HASH_PRIME
        first, second, third = (in_word[offset : offset + size] for offset in range(3))
        within_one_word = np.stack(
            [first, first | second, second, second & third], axis=1
        )
        yield (
            hashes.ravel().compress(within_one_word.ravel()) * _HASH_SPREAD >> 32 - bits
        ).astype(np.intp)


def _build_training_sample(docs: DataFrame, config: TrainingConfig) -> _Sample:
    valid_docs = (
        docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select(sanitized_text(), F.col("lang").cast("string"))
        .withColumn("draw", xxhash64("text", "lang", lit(config.seed)))
    )
    hashes = materialize_as_table(valid_docs.select("lang", "draw").distinct())
    counts = dict(hashes.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > min(MAX_LANGUAGES, config.max_documents):
        raise ValueError("The column lang holds too many languages for the sample.")
    if not counts:
        return _Sample([], hashes, 0)
    quota = config.max_documents // len(counts)
    # Hashes are uniform, so those far too large to be among a language's smallest can be filtered out before ranking.
    fractions = create_map(
        *(
            lit(x)
            for lang, count in counts.items()
            for x in (lang, (2 * quota + 100) / count)
        )
    )
    sampled_keys = (
        hashes.filter(F.col("draw") / 2.0**64 + 0.5 <= fractions[F.col("lang")])
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("rank") <= quota)
    )
    num_batches = math.ceil(
        sum(min(count, quota) for count in counts.values()) / _DOCUMENTS_PER_BATCH
    )
    # A language's first documents always go to the training set.
    partition = 2 * pmod("draw", lit(num_batches)) + (
        F.col("rank") % _CALIBRATION_EVERY == 0
    ).cast("int")
    sampled = valid_docs.join(broadcast(sampled_keys), ["lang", "draw"]).dropDuplicates(
        ["lang", "draw"]
    )
    sampled = sampled.withColumn("part", partition.cast("int")).repartitionById(
        num_batches, expr("int(part div 2)")
    )
    count_subwords = partial(_build_examples, bits=config.bucket_bits)
    example = apply_text_udf(
        count_subwords, "buckets binary, counts binary, excerpt binary", F.col("text")
    )
    table = sampled.withColumn("example", example).select(
        "lang", "draw", "example.*", "part"
    )
    return _Sample(
        sorted(counts), materialize_as_table(table, partition_by="part"), num_batches
    )


def _build_examples(texts: pa.Array, bits: int) -> pa.StructArray:
    """Return each text's subword buckets, their counts, and the buckets of an excerpt of randomly sampled words."""
    examples = []
    width = _EXCERPT_WIDTHS[-1]
    fallback = [np.zeros(1, int)]
    for text in texts.to_pylist():
        buckets, counts = np.unique(
            np.concatenate([*subword_buckets(text, bits)] or fallback),
            return_counts=True,
        )
        words = _WORD.findall(text) or [text]
        word_indices = np.random.default_rng(xxh64_intdigest(text.encode())).integers(
            len(words), size=width // 4
        )
        excerpt = next(
            subword_buckets(" ".join(words[i] for i in word_indices), bits), buckets
        )
        examples.append((buckets, counts, np.resize(excerpt, width)))
    columns = (
        pack_binary(np.concatenate(col, dtype=np.int32), np.array(list(map(len, col))))
        for col in zip(*examples)
    )
    return to_struct_array(**dict(zip(_Example._fields[1:], columns)))
