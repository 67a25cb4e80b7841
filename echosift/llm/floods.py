"""Detect duplicate clusters large enough to skew the statistics learned for a language.

Each text has two signatures, the minimum and maximum hash of its five-word shingles, and near-duplicates almost always
share one of them. A *duplicate cluster* is two or more texts that share a signature and account for over 1% of their
language's bytes. This threshold is independent of corpus size and limits each language to fewer than 200 clusters.
"""

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, octet_length
from xxhash import xxh64_intdigest

from echosift.llm.batches import apply_text_udf
from echosift.llm.text import Words
from echosift.operators.skew import group_join
from echosift.session import materialize_as_table

MIN_CLUSTER_PERCENT = 1
SHINGLE_WORDS = 5

_NUM_SIGNATURES = 2
_NO_SIGNATURE = 0
# The 64-bit FNV prime.
_HASH_PRIME = 1099511628211

DuplicateClusters = Mapping[tuple[str, int], int]


def find_duplicate_clusters(texts: DataFrame, max_languages: int) -> DuplicateClusters:
    """Return the number of texts in each duplicate cluster, keyed by language and signature.

    ``text`` and ``lang`` must not be null. Raises ``ValueError`` if there are more clusters than ``max_languages``
    languages could produce.
    """
    signature = explode_outer(
        apply_text_udf(_compute_signature_lists, "array<long>", col("text"))
    )
    signature_stats = materialize_as_table(
        texts.select(
            "lang", octet_length("text").alias("bytes"), signature.alias("signature")
        )
        .groupBy("lang", "signature")
        .agg(count("*").alias("copies"), F.sum("bytes").alias("bytes"))
    )
    totals = signature_stats.groupBy("lang").agg(
        (F.sum("bytes") / _NUM_SIGNATURES).alias("total")
    )
    duplicates = signature_stats.filter(
        (col("copies") > 1) & (col("signature") != _NO_SIGNATURE)
    )
    clusters = group_join(duplicates, totals, ["lang"]).filter(
        100 * col("bytes") > MIN_CLUSTER_PERCENT * col("total")
    )
    max_clusters = max_languages * _NUM_SIGNATURES * 100 // MIN_CLUSTER_PERCENT
    cluster_rows = clusters.select("lang", "signature", "copies").take(max_clusters + 1)
    if len(cluster_rows) > max_clusters:
        raise ValueError(f"The column lang holds more than {max_languages} languages.")
    return {(lang, signature): size for lang, signature, size in cluster_rows}


def get_cluster_sizes(
    words: Words, langs: list[str], floods: DuplicateClusters
) -> np.ndarray:
    """Return the size of the largest duplicate cluster each text belongs to, or 1 if it belongs to none."""
    if not floods:
        return np.ones(len(langs), np.int64)
    signatures = _compute_signatures(words, len(langs)).tolist()
    return np.array(
        [
            max(floods.get((lang, sig), 1) for sig in sig_pair)
            for lang, sig_pair in zip(langs, signatures)
        ]
    )


def _compute_signatures(words: Words, texts: int) -> np.ndarray:
    vocabulary = words.spellings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64).view(np.int64)[
        words.codes
    ]
    starts = np.flatnonzero(
        words.rows[: 1 - SHINGLE_WORDS] == words.rows[SHINGLE_WORDS - 1 :]
    )
    shingle_hashes = reduce(
        lambda acc, offset: (acc ^ hashes[starts + offset]) * _HASH_PRIME,
        range(SHINGLE_WORDS),
        0,
    )
    min_hashes, max_hashes = np.full((_NUM_SIGNATURES, texts), _NO_SIGNATURE, np.int64)
    np.minimum.at(min_hashes, words.rows[starts], shingle_hashes)
    np.maximum.at(max_hashes, words.rows[starts], shingle_hashes)
    return np.column_stack([min_hashes, max_hashes])


def _compute_signature_lists(texts: pa.Array) -> pa.ListArray:
    signatures = _compute_signatures(Words.of(texts), len(texts))
    return pa.ListArray.from_arrays(
        np.arange(0, signatures.size + 1, _NUM_SIGNATURES), signatures.ravel()
    )
