"""Join decisions back to documents while shuffling as little text as possible.

A decision is a narrow row identified by a document key, and only documents that change need one. If the measured size
of the decisions is small enough, they are broadcast and no text is shuffled. Otherwise a fixed-size Bloom filter finds
the rows that definitely have no decision, and only the remaining rows are shuffled. The false positive rate grows with
the number of decisions, until at a few hundred million every row is shuffled. Both strategies give the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from echosift.llm.documents import KEY, with_document_key
from echosift.session import materialize_as_table

MAX_BROADCAST_BYTES = 32 << 20
# Maximum number of 64-bit words in the Bloom filter. An id sets a few bits of one word, so one lookup tests them all.
FILTER_WORDS = 1 << 20

_BITS_PER_ID = 3
_DECISION_BYTES = 64


def join_decisions(
    docs: DataFrame, decisions: DataFrame, extra_bytes: Column | int = 0
) -> DataFrame:
    """Apply `with_document_key` to ``docs`` and left join ``decisions``. Documents without a decision get nulls.

    ``decisions`` must be a stored or materialized table with at most one row per key. ``extra_bytes`` is the size of
    a decision's payload beyond a few numeric fields.
    """
    keyed_docs = with_document_key(docs)
    estimated_bytes = (
        decisions.agg(F.sum(lit(_DECISION_BYTES).cast("long") + extra_bytes)).first()[0]
        or 0
    )
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        return keyed_docs.join(broadcast(decisions), KEY, "left")
    word_index, bitmask = _bloom_filter_position()
    bloom = materialize_as_table(
        decisions.groupBy(word_index.alias("word")).agg(bit_or(bitmask).alias("bits"))
    )
    probed = keyed_docs.join(broadcast(bloom), word_index == col("word"), "left")
    might_match = col("bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    joined = (
        probed.filter(might_match)
        .select(*keyed_docs.columns)
        .join(decisions, KEY, "left")
    )
    return joined.unionByName(
        probed.filter(~might_match).select(*keyed_docs.columns),
        allowMissingColumns=True,
    )


def select_by_keys(
    docs: DataFrame, key_counts: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Return each document, with all its columns, once per occurrence of its key in ``selected_keys``.

    ``key_counts`` must list every key of ``docs``, with ``n_rows`` summing to that key's row count. Rows that share a
    key are deduplicated to a single representative.
    """
    counts = key_counts.select(*KEY, "n_rows", lit(0).alias("times")).union(
        selected_keys.select(*KEY, lit(0), lit(1))
    )
    changes = materialize_as_table(
        counts.groupBy(*KEY)
        .agg(
            (F.sum("n_rows") > 1).alias("repeated"),
            F.sum("times").cast("int").alias("times"),
        )
        .filter("repeated OR times != 1")
    )
    joined = join_decisions(docs, changes).fillna({"repeated": False, "times": 1})
    if not changes.filter("repeated AND times > 0").isEmpty():
        joined = joined.filter("NOT repeated").unionByName(
            joined.filter("repeated AND times > 0").dropDuplicates(KEY)
        )
    return joined.select("row", explode(array_repeat(lit(0), "times"))).select("row.*")


def _bloom_filter_position() -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for a row's ``id``."""
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(xxhash64(id, {seed}) & 63))" for seed in range(_BITS_PER_ID)
    )
    return pmod(xxhash64("id"), lit(FILTER_WORDS)), expr(bitmask_sql)
