"""Mix sources by temperature sampling. No Python runs on executors, and only a few aggregates are collected.

A source's weight is its share of all tokens, raised to an exponent and normalised: 1 keeps the original distribution,
and 0 makes it uniform. The weights split a token budget into per-source quotas. A quota is filled with full epochs and
then a partial one, each epoch being a new permutation of the source's document blocks. A source of ``n`` documents has
about ``sqrt(n)`` blocks of ``sqrt(n)`` documents, so no task has to sort an entire source.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    try_divide,
    xxhash64,
)

from echosift.llm.decisions import select_by_keys
from echosift.llm.documents import KEY, WORD_PATTERN, key_columns
from echosift.operators.skew import group_join, null_safe_join
from echosift.session import materialize_as_table

_BISECTION_PASSES = 5
_HALVINGS_PER_PASS = 6


@dataclass(frozen=True)
class MixTarget:
    """Targets and limits for a mixture.

    ``entropy`` is the target entropy of the weights, as a fraction of the maximum for the number of sources. No source
    is read more than ``max_epochs`` times, even if the entropy then falls short. ``budget`` is a multiple of the total
    token count.
    """

    entropy: float = 0.99
    max_epochs: float = 4.0
    budget: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1 or not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "The entropy must lie in [0, 1], and the budget above 0 and within max_epochs."
            )


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Sample a mixture and return one row for each time a document is sampled.

    The columns are ``doc_id``, ``source``, ``n_tokens``, ``epoch`` (from 0), the source's ``weight``, the ``exponent``
    and ``position`` (0 to 1). When sorted by position, every contiguous range of the mixture has the target weights.
    A source deviates from its quota by at most half a document.

    ``tokens`` defaults to the word count of the full text plus one end token; nulls and values below 1 count as 1.
    Null is treated as its own source. Rows with the same id and text are deduplicated, keeping the minimum source. The
    result depends on the seed but not on row order. Other columns are ignored, and empty input produces empty output.
    """
    return _sample_documents(_count_document_tokens(docs, tokens), target).drop(*KEY)


def draw_mixture(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Return each document, with all its columns, as many times as `mix_sources` samples it."""
    token_counts_df = _count_document_tokens(docs, tokens)
    return select_by_keys(
        docs, token_counts_df, _sample_documents(token_counts_df, target)
    )


def _count_document_tokens(docs: DataFrame, tokens: Column | None) -> DataFrame:
    tokens = regexp_count("text", lit(WORD_PATTERN)) + 1 if tokens is None else tokens
    return materialize_as_table(
        docs.select(
            *key_columns(),
            "doc_id",
            "source",
            greatest(tokens.cast("long"), lit(1)).alias("n_tokens")
        )
        .groupBy(*KEY)
        .agg(
            *(F.min(name).alias(name) for name in ("doc_id", "source", "n_tokens")),
            count("*").alias("n_rows")
        )
    )


def _sample_documents(token_counts_df: DataFrame, target: MixTarget) -> DataFrame:
    sources_df = materialize_as_table(
        token_counts_df.groupBy("source").agg(
            F.sum("n_tokens").alias("supply"), ceil(sqrt(count("*"))).alias("blocks")
        )
    )
    block = pmod(xxhash64(lit(target.seed), *KEY), col("blocks"))
    doc_blocks_df = group_join(
        token_counts_df, sources_df.select("source", "blocks"), ["source"]
    ).withColumn("block", block)
    candidates_df = null_safe_join(
        doc_blocks_df,
        _select_blocks_within_quota(
            doc_blocks_df, _compute_quotas(sources_df, target), target
        ),
        ["source", "block"],
    )
    block_window = Window.partitionBy("source", "block", "epoch").orderBy(
        xxhash64(lit(target.seed), "epoch", *KEY), *KEY
    )
    midpoint = (
        col("before") + F.sum("n_tokens").over(block_window) - col("n_tokens") / 2
    )
    return (
        candidates_df.withColumn("position", try_divide(midpoint, col("quota")))
        .filter("position <= 1")
        .select(
            *KEY,
            "doc_id",
            "source",
            "n_tokens",
            "epoch",
            "position",
            "weight",
            "exponent"
        )
    )


def _compute_quotas(sources_df: DataFrame, target: MixTarget) -> DataFrame:
    total_tokens = sources_df.agg(F.sum("supply")).first()[0] or 1
    shares_df = sources_df.withColumn("share", col("supply") / total_tokens)
    exponent = _bisect_exponent(shares_df, target)
    weight = F.pow("share", exponent) / (
        shares_df.agg(F.sum(F.pow("share", exponent))).first()[0] or 1.0
    )
    quota = least(
        F.round(weight * target.budget * total_tokens),
        floor(col("supply") * target.max_epochs),
    )
    return shares_df.select(
        "source",
        "supply",
        quota.cast("long").alias("quota"),
        F.round(weight, 12).alias("weight"),
        lit(exponent).alias("exponent"),
    )


def _bisect_exponent(shares_df: DataFrame, target: MixTarget) -> float:
    """Find the largest exponent at which the weights reach either the target entropy or the epoch limit.

    Entropy and repetition both decrease as the exponent increases. Each pass over the sources evaluates every midpoint
    that several bisection steps could need.
    """
    mass = F.pow("share", "exponent")
    entropy = log(F.sum(mass)) - F.sum(mass * log(mass)) / F.sum(mass)
    is_too_high = entropy < target.entropy * log(count("*"))
    is_too_high &= (
        target.budget * F.max(mass / col("share")) / F.sum(mass) < target.max_epochs
    )
    low, width = 0.0, 1.0
    for _ in range(_BISECTION_PASSES):
        width /= 2**_HALVINGS_PER_PASS
        grid_df = shares_df.select(
            "share", explode(sequence(lit(1), lit(2**_HALVINGS_PER_PASS))).alias("step")
        )
        candidates_df = (
            grid_df.withColumn("exponent", low + width * grid_df.step)
            .groupBy("exponent")
            .agg(is_too_high.alias("steep"))
        )
        low = max(
            (row.exponent for row in candidates_df.collect() if not row.steep),
            default=low,
        )
        if low == 1:
            break
    return low


def _select_blocks_within_quota(
    doc_blocks_df: DataFrame, quotas_df: DataFrame, target: MixTarget
) -> DataFrame:
    """Return the (block, epoch) pairs that start within their source's quota, with the token offset in ``before``."""
    blocks_df = group_join(
        doc_blocks_df.groupBy("source", "block").agg(F.sum("n_tokens").alias("size")),
        quotas_df,
        ["source"],
    )
    epochs_df = blocks_df.withColumn(
        "epoch", explode(sequence(lit(0), expr("greatest(quota - 1, 0) div supply")))
    )
    sort_key = xxhash64(lit(target.seed), "source", "epoch", "block")
    running_total = F.sum("size").over(
        Window.partitionBy("source", "epoch").orderBy(sort_key, "block")
    )
    start_offset = col("epoch") * col("supply") + running_total - col("size")
    return epochs_df.withColumn("before", start_offset).filter("before < quota")
