"""Score documents by masked pseudo-likelihood (Salazar et al., 2020), predicting each word from bidirectional context.

Words are hashed into a fixed-size token vocabulary. A network predicts each token from its context, and word counts
give the probability of the word given its token. The network size is therefore independent of the corpus, while the
counts, which grow with it, stay in a distributed table. Each token reserves probability mass for out-of-vocabulary
(OOV) words (Witten and Bell, 1991), which are scored by a byte bigram model. Training uses iterative parameter mixing:
in each phase every task runs gradient descent on its own shard, and the updates are averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    rint,
    try_divide,
)

from echosift.llm.batches import (
    Batches,
    map_batches,
    pack_binary,
    apply_text_udf,
    sanitized_text,
    group_sorted_batches,
    to_struct_array,
    sum_arrays,
    slice_text_batches,
)
from echosift.llm.documents import (
    KEY,
    estimate_num_buckets,
    assign_random_bucket,
    key_columns,
)
from echosift.llm.model_files import load_model, save_model
from echosift.llm.spelling import PAIRS_SHAPE, Spellings, bigram_log_probabilities
from echosift.llm.text import Words
from echosift.llm.window_network import WindowNetwork
from echosift.operators.skew import lookup_join
from echosift.session import materialize_as_table

_MODEL_KIND = "hashed_masked_language_model"
_GREATEST_NEW_COUNT = 0.5
_SCORED_AT_ONCE = 1024
_PARAMETERS_PER_BLOCK = 2048
_COUNTS_SUMMED_AT_ONCE = 1 << 19
# Log values are summed in fixed point at this resolution, so the result does not depend on summation order.
_RESOLUTION = 2.0**-24


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each epoch uses every word of every document as a target once.

    The counts of up to ``cached_words`` frequent words are shipped to tasks, so those words skip the join. This does
    not affect scores.
    """

    network: WindowNetwork = WindowNetwork()
    epochs: int = 1
    phases: int = 4
    shard_bytes: int = 16 << 20
    targets_per_step: int = 1024
    learning_rate: float = 0.01
    seed: int = 42
    cached_words: int = 1 << 18


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained masked language model.

    ``word_counts`` holds the ``count`` of every ``word`` in the corpus, keyed by its 64-bit hash. ``unseen`` is the
    pseudo-count reserved for OOV words, and ``token_totals`` includes each token's share of it.
    """

    network: WindowNetwork
    parameters: np.ndarray
    priors: np.ndarray
    spelling: np.ndarray
    unseen: float
    token_totals: np.ndarray
    cached_words: np.ndarray
    cached_counts: np.ndarray
    word_counts: DataFrame

    def __getstate__(self) -> dict:
        """Exclude the ``word_counts`` DataFrame when pickling the model for tasks; it is read through a join."""
        return {
            name: value for name, value in vars(self).items() if name != "word_counts"
        }

    @classmethod
    def train(cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()) -> Self:
        """Train a model on the full ``text`` of every document.

        Shards are assigned by hash, so the result does not depend on the cluster or row order. Null and empty texts
        contribute nothing, and duplicate rows count each time. Columns other than ``doc_id`` and ``text`` are ignored.
        Empty input produces a model that treats every word as OOV.
        """
        model = cls._counted(docs, config)
        num_shards = estimate_num_buckets(docs, config.shard_bytes, config.phases)
        tokens = apply_text_udf(
            partial(_tokenize, network=model.network), "binary", sanitized_text()
        )
        train_df = docs.select(
            assign_random_bucket(num_shards).alias("shard"),
            *key_columns(),
            tokens.alias("tokens"),
        )
        train_df = materialize_as_table(
            train_df.withColumn("phase", col("shard") % config.phases),
            partition_by="phase",
        )
        partition_id = expr(f"int(shard div {config.phases})")
        total_phases = config.epochs * config.phases
        for phase in range(total_phases):
            phase_df = train_df.filter(col("phase") == phase % config.phases)
            phase_df = phase_df.repartitionById(
                num_shards // config.phases, partition_id
            ).sortWithinPartitions("shard", *reversed(KEY))
            rate = config.learning_rate * (1 - phase / total_phases)
            compute_updates = partial(
                model._changes, targets=config.targets_per_step, rate=rate
            )
            updates_df = map_batches(
                phase_df,
                compute_updates,
                "start long, shard long, seen long, change binary",
            )
            model = replace(
                model,
                parameters=model.parameters
                + _average_updates(updates_df, len(model.parameters)),
            )
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`. The directory ``path`` must remain available while the model is in use."""
        fields = load_model(spark, path, _MODEL_KIND)
        return cls(WindowNetwork(**fields.pop("network")), **fields)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the directory ``path``."""
        save_model(
            spark, path, _MODEL_KIND, vars(self) | {"network": asdict(self.network)}
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, the total ``log_likelihood`` and ``pseudo_perplexity`` for each row.

        Every word of the full text is masked in turn. High perplexity indicates unusual text, and very low perplexity
        indicates repetitive text. Null and empty texts have no tokens, a log-likelihood of 0 and a null perplexity.
        Duplicate rows get identical results, other columns are ignored, and empty input produces empty output.
        """
        sums_schema = "n_tokens long, predicted double, uncached array<struct<word long, if_new float>>"
        sums = apply_text_udf(self._sums, sums_schema, sanitized_text()).alias("sums")
        indexed_df = docs.select(
            monotonically_increasing_id().alias("place"), "doc_id", sums
        )
        partial_scores_df = materialize_as_table(
            indexed_df.select("place", "doc_id", "sums.*")
        )
        uncached_df = lookup_join(
            partial_scores_df.select("place", inline("uncached")),
            self.word_counts,
            "word",
        )
        scaled_log_count = rint(coalesce(log("count"), "if_new") / _RESOLUTION).cast(
            "long"
        )
        joined_df = partial_scores_df.join(
            uncached_df.groupBy("place").agg(F.sum(scaled_log_count).alias("counted")),
            "place",
            "left",
        )
        log_likelihood = col("predicted") + coalesce("counted", lit(0)) * _RESOLUTION
        scores_df = joined_df.select(
            "doc_id", "n_tokens", log_likelihood.alias("log_likelihood")
        )
        return scores_df.withColumn(
            "pseudo_perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
        )

    @classmethod
    def _counted(cls, docs: DataFrame, config: TrainingConfig) -> Self:
        """Build the initial model from the corpus's word and byte bigram counts, with an untrained network."""
        network = config.network
        num_bigrams = math.prod(PAIRS_SHAPE)
        counts_df = map_batches(
            docs.select(sanitized_text()), _count_words, "text string, count long"
        )
        # Tasks have already pre-aggregated their counts. Repartitioning first avoids a redundant map-side aggregation.
        counts_df = (
            counts_df.repartition("text")
            .groupBy("text")
            .agg(F.sum("count").alias("count"))
        )
        vocab_df = materialize_as_table(
            counts_df.withColumn(
                "word", apply_text_udf(_hash_words, "long", col("text"))
            )
        )

        def count_bigrams_and_tokens(batches: Batches) -> Iterator[np.ndarray]:
            for batch in slice_text_batches(batches):
                spellings = Spellings.of(batch["text"])
                tokens = spellings.tokens(batch["word"].to_numpy(), network)
                counts_by_token = (
                    np.bincount(tokens, weights, network.edge)
                    for weights in (None, batch["count"])
                )
                yield np.concatenate([spellings.pair_counts(), *counts_by_token])

        totals = sum_arrays(
            vocab_df, count_bigrams_and_tokens, (num_bigrams + 2 * network.edge,)
        )
        bigram_counts, distinct_counts, token_counts = np.split(
            totals, [num_bigrams, num_bigrams + network.edge]
        )
        word_counts = vocab_df.select("word", "count")
        frequent_df = word_counts.filter(
            col("count") > _max_uncached_count(vocab_df, config.cached_words)
        )
        return cls(
            network,
            network.initial(config.seed),
            network.priors(token_counts),
            bigram_log_probabilities(bigram_counts),
            float((distinct_counts + 1).sum()),
            token_counts + distinct_counts + 1,
            *(
                column.to_numpy()
                for column in frequent_df.toArrow().sort_by("word").columns
            ),
            word_counts,
        )

    def _changes(self, batches: Batches, targets: int, rate: float) -> Batches:
        """Train on each shard and yield the delta of every changed parameter block, with the shard's target count."""
        starts = np.arange(0, len(self.parameters), _PARAMETERS_PER_BLOCK)
        for shard, shard_batches in group_sorted_batches(batches, "shard"):
            sequences = _iter_training_sequences(shard_batches, self.network, targets)
            parameters, num_targets = self.network.descend(
                self.parameters, self.priors, sequences, rate
            )
            deltas, repeat = np.split(
                parameters - self.parameters, starts[1:]
            ), partial(np.full_like, starts)
            updates = {
                "start": starts,
                "shard": repeat(shard),
                "seen": repeat(num_targets),
                "change": list(map(bytes, deltas)),
            }
            yield pa.record_batch(updates).filter([delta.any() for delta in deltas])

    def _sums(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token count, uncached words, and log-likelihood assuming a count of 1 for those words."""
        words = Words.of(texts)
        spellings = Spellings.of(words.spellings)
        hashes = spellings.hashes()
        tokens = spellings.tokens(hashes, self.network)
        counts = self._cached(hashes)
        log_probs = (
            self._predicted(words, tokens)
            + np.log(counts.clip(1) / self.token_totals[tokens])[words.codes]
        )
        # An OOV word gets the reserved count times its spelling probability, capped below that of a word seen once.
        oov_log_counts = np.minimum(
            spellings.logarithms(self.spelling) + np.log(self.unseen),
            np.log(_GREATEST_NEW_COUNT),
        )
        is_uncached = (counts == 0)[words.codes]
        uncached = words.codes[is_uncached]
        offsets = words.rows[is_uncached].searchsorted(np.arange(len(texts) + 1))
        uncached_words = to_struct_array(
            word=hashes[uncached], if_new=oov_log_counts[uncached].astype(np.float32)
        )
        return to_struct_array(
            n_tokens=np.bincount(words.rows, minlength=len(texts)),
            predicted=np.bincount(words.rows, log_probs, len(texts)).astype(float),
            uncached=pa.ListArray.from_arrays(offsets, uncached_words),
        )

    def _cached(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the cached count of each word hash, returning 0 on a cache miss."""
        order = hashes.argsort()
        counts = np.zeros(len(hashes))
        if len(self.cached_words):
            indices = self.cached_words[:-1].searchsorted(hashes[order])
            counts[order] = self.cached_counts[indices] * (
                self.cached_words[indices] == hashes[order]
            )
        return counts

    def _predicted(self, words: Words, tokens: np.ndarray) -> np.ndarray:
        """Return the log-probability of each word's token."""
        # Use float64: float32 matmul rounding varies by row position, so a score would depend on the preceding texts.
        radius = self.network.reach
        layers = self.network.layers(self.parameters.astype(float))
        positions = np.arange(len(words.rows)) + radius * words.rows
        starts = range(0, positions.max(initial=0) + 1, _SCORED_AT_ONCE)
        sequence = np.full(
            len(starts) * _SCORED_AT_ONCE + 2 * radius, self.network.edge
        )
        sequence[positions + radius] = tokens[words.codes]
        chunks = (
            sequence[start : start + _SCORED_AT_ONCE + 2 * radius] for start in starts
        )
        return np.concatenate(
            [
                self.network.log_probabilities(layers, self.priors, chunk)
                for chunk in chunks
            ]
        )[positions]


def _count_words(batches: Batches) -> Batches:
    """Yield partial word counts for a task, pre-aggregating slices in a bounded buffer."""
    slices = (Words.of(batch["text"]) for batch in slice_text_batches(batches))
    tables = (
        pa.table({"text": words.spellings, "count": np.bincount(words.codes)})
        for words in slices
    )
    for counts in tables:
        while (
            len(counts) < _COUNTS_SUMMED_AT_ONCE
            and (next_counts := next(tables, None)) is not None
        ):
            counts = pa.concat_tables([counts, next_counts])
        aggregated = counts.group_by("text", use_threads=False).aggregate(
            [("count", "sum")]
        )
        yield from aggregated.rename_columns({"count_sum": "count"}).to_batches()


def _hash_words(words: pa.Array) -> pa.Array:
    return pa.array(Spellings.of(words).hashes())


def _tokenize(texts: pa.Array, network: WindowNetwork) -> pa.Array:
    """Tokenize each text and append ``network.reach`` padding tokens."""
    words = Words.of(texts)
    spellings = Spellings.of(words.spellings)
    lengths = np.bincount(words.rows, minlength=len(texts)) + network.reach
    sequence = np.full(lengths.sum(), network.edge, np.min_scalar_type(network.edge))
    positions = np.arange(len(words.rows)) + network.reach * words.rows
    sequence[positions] = spellings.tokens(spellings.hashes(), network)[words.codes]
    return pack_binary(sequence, lengths)


def _iter_training_sequences(
    shard: Batches, network: WindowNetwork, targets: int
) -> Iterator[np.ndarray]:
    """Split a shard's tokens into sequences that overlap only by their context, so each token is a target once."""
    overlap = 2 * network.reach
    buffer = np.full(network.reach, network.edge, np.min_scalar_type(network.edge))
    for batch in shard:
        buffer = np.concatenate(
            [buffer, np.frombuffer(b"".join(batch["tokens"].to_pylist()), buffer.dtype)]
        )
        while len(buffer) >= targets + overlap:
            yield buffer[: targets + overlap].astype(np.intp)
            buffer = buffer[targets:]
    if len(buffer) > overlap:
        yield buffer.astype(np.intp)


def _max_uncached_count(words: DataFrame, capacity: int) -> int:
    # Safe to collect: a corpus of n words has fewer than sqrt(2n) distinct counts.
    for count, num_words in sorted(
        words.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        capacity -= num_words
        if capacity < 0:
            return count
    return 0


def _average_updates(updates_df: DataFrame, size: int) -> np.ndarray:
    """Average the updates to each parameter block, weighted by each shard's target count.

    Updates are summed in a fixed order to keep floating-point rounding deterministic.
    """

    def average_blocks(batches: Batches) -> Batches:
        for start, block_batches in group_sorted_batches(batches, "start"):
            total, num_targets = 0.0, 0
            for row in (row for batch in block_batches for row in batch.to_pylist()):
                total += (
                    np.frombuffer(row["change"], np.float32).astype(float) * row["seen"]
                )
                num_targets += row["seen"]
            yield pa.record_batch(
                {
                    "start": [start],
                    "change": [
                        (total / max(num_targets, 1)).astype(np.float32).tobytes()
                    ],
                }
            )

    sorted_df = updates_df.repartition("start").sortWithinPartitions("start", "shard")
    delta = np.zeros(size, np.float32)
    for start, block in map_batches(
        sorted_df, average_blocks, "start long, change binary"
    ).collect():
        delta[start : start + _PARAMETERS_PER_BLOCK] = np.frombuffer(block, np.float32)
    return delta
