"""BM25 ranked search with integer arithmetic, over an inverted index of impact-sorted posting lists.

The index is partitioned by document: each task builds bounded-size shards from the texts it reads, so no text is
shuffled and even a term that occurs in every document causes no skew. A search joins each shard's posting lists to the
query blocks that need them, finds the exact top-k per shard with `top_documents`, and merges the results.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    explode,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    struct,
    translate,
    xxhash64,
)

from echosift.llm.batches import (
    Batches,
    map_batches,
    pack_binary,
    sanitized_text,
    group_sorted_batches,
    slice_text_batches,
)
from echosift.llm.model_files import load_model, save_model
from echosift.llm.nra import PostingLists, top_documents
from echosift.llm.text import Words
from echosift.operators.skew import lookup_join
from echosift.session import add_library_to_worker_path, materialize_as_table

# A term is a sequence of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHARD_BYTES = 16 << 20
QUERIES_PER_BLOCK = 1000
MAX_BROADCAST_BYTES = 16 << 20

_MODEL_KIND = "lexical_index"
_INDEX_TYPE = "shard long, term string, length long, docs binary, impacts binary, doc_ids array<long>"
# Sentinel term for the row that holds a shard's document ids. Real terms are never empty.
_ROSTER = ""
_DOC_NUMBER = np.dtype("<u2")
_IMPACT = np.dtype("<u4")
_BYTES_PER_ROW = 32
# Translation table that lowercases term bytes and maps all other bytes to a space.
_FOLDED = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class BM25Params:
    """BM25's ``k1`` in tenths and its ``b`` in hundredths. Every division rounds down, so scores add up exactly."""

    saturation: int = 20
    length_effect: int = 50

    def __post_init__(self) -> None:
        if self.saturation < 0 or not 0 <= self.length_effect <= 100:
            raise ValueError(
                "The saturation cannot be negative, and the effect of length lies from 0 to 100."
            )

    def length_norm(self, length: int, num_docs: int, total_terms: int) -> int:
        """Return the length normalization factor, scaled so that a document of average length gets 100."""
        return (
            100
            - self.length_effect
            + self.length_effect * length * num_docs // max(total_terms, 1)
        )

    def impacts(self, term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return each posting's impact: the fraction of the term's weight added to the score, in millionths."""
        return (
            10**9 * term_freqs // (1000 * term_freqs + self.saturation * length_norms)
        )


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index. ``lists`` has one row per shard and term; ``documents`` counts documents with any terms."""

    lists: DataFrame
    documents: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        bm25: BM25Params = BM25Params(),
        vocabulary: pa.Array | None = None,
        shard_bytes: int = SHARD_BYTES,
    ) -> Self:
        """Index each row's full ``text`` under its integer ``doc_id``, lowercasing ASCII letters.

        If a ``vocabulary`` is given, only its terms get posting lists, though all terms count towards document length.
        Every row is a document, including duplicates and rows with a null id. Null texts and texts without terms are
        excluded from corpus statistics and never match. Other columns are ignored, and empty input produces an index
        that matches nothing.
        """
        texts = docs.select(col("doc_id").cast("long"), sanitized_text())
        lengths = texts.select(regexp_count("text", lit(TERM_PATTERN)).alias("length"))
        num_docs, total_terms = lengths.agg(
            count_if(col("length") > 0), F.sum("length")
        ).first()

        def index_shards(batches: Batches) -> Batches:
            for shard in _split_into_shards(batches, shard_bytes):
                yield from _index_shard(
                    shard, bm25, num_docs, total_terms, vocabulary
                ).to_batches()

        texts_with_row_id = texts.withColumn("place", monotonically_increasing_id())
        return cls(
            materialize_as_table(
                map_batches(texts_with_row_id, index_shards, _INDEX_TYPE)
            ),
            num_docs,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by `save`. The directory ``path`` must exist for as long as the index is in use."""
        return cls(**load_model(spark, path, _MODEL_KIND))

    def save(self, path: str) -> None:
        """Save the index to the directory ``path``."""
        save_model(self.lists.sparkSession, path, _MODEL_KIND, vars(self))

    def search(self, queries: DataFrame, k: int = 50) -> DataFrame:
        """Return each query's top ``k`` documents scoring above 0: ``item_id``, ``rank``, ``doc_id`` and ``score``.

        A query consists of the distinct terms in the full ``text`` of all rows sharing an ``item_id``; null is a valid
        id. A query with no indexed terms returns no rows. Ranks start at 1, and ties are broken by ascending
        ``doc_id``, nulls last.
        """
        return self._search(_extract_query_terms(queries), k)

    def _search(self, query_terms: DataFrame, k: int) -> DataFrame:
        if k < 1:
            raise ValueError(
                f"A search returns at least one document for each query, not {k}."
            )
        add_library_to_worker_path(query_terms.sparkSession)
        join = (
            _broadcast_join
            if _can_broadcast(query_terms)
            else partial(lookup_join, how="inner")
        )
        doc_freqs = join(
            self.lists.select("term", "length"),
            query_terms.select("term").distinct(),
            "term",
        )
        idf_ratio = (2.0 * self.documents + 2) / (2 * F.sum("length") + 1)
        weights = (
            doc_freqs.groupBy("term")
            .agg(floor(1000 * log(idf_ratio)).alias("weight"))
            .filter("weight > 0")
        )
        matched_lists = join(
            self.lists,
            materialize_as_table(_build_query_blocks(query_terms, weights)),
            "term",
        )
        result_schema = f"item_id {query_terms.schema['item_id'].dataType.simpleString()}, doc_id long, score long"

        def search_shard(lists: pa.Table) -> pa.Table:
            return _search_shard(lists, k)

        shard_hits = (
            matched_lists.drop("term")
            .groupBy("shard", "block")
            .applyInArrow(search_shard, result_schema)
        )
        rank = row_number().over(
            Window.partitionBy("item_id").orderBy(
                desc("score"), asc_nulls_last("doc_id")
            )
        )
        return shard_hits.select(
            "item_id", rank.alias("rank"), "doc_id", "score"
        ).filter(col("rank") <= k)


def search_documents(
    docs: DataFrame, queries: DataFrame, k: int = 50, bm25: BM25Params = BM25Params()
) -> DataFrame:
    """Run `LexicalIndex.search` on a temporary index, restricted to the query terms if they fit in a broadcast."""
    query_terms = _extract_query_terms(queries)
    terms = query_terms.select("term").distinct()
    vocabulary = (
        terms.toArrow()["term"].combine_chunks()
        if _can_broadcast(query_terms)
        else None
    )
    return LexicalIndex.build(docs, bm25, vocabulary)._search(query_terms, k)


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    lowercased = translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    terms = explode(regexp_extract_all(lowercased, lit(TERM_PATTERN), 0))
    return materialize_as_table(
        queries.select("item_id", terms.alias("term")).distinct()
    )


def _can_broadcast(query_terms: DataFrame) -> bool:
    row_bytes = (
        octet_length(concat_ws("", col("item_id").cast("string"), "term"))
        + _BYTES_PER_ROW
    )
    return (query_terms.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def _broadcast_join(lists: DataFrame, small: DataFrame, key: str) -> DataFrame:
    return lists.join(broadcast(small), key)


def _build_query_blocks(query_terms: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per query block and term, with the term's weight and the queries (``items``) that contain it."""
    num_blocks = max(
        math.ceil(query_terms.select("item_id").distinct().count() / QUERIES_PER_BLOCK),
        1,
    )
    grouped = query_terms.groupBy(
        "term", pmod(xxhash64("item_id"), lit(num_blocks)).alias("block")
    )
    block_terms = grouped.agg(collect_list(struct("item_id")).alias("items")).join(
        weights, "term"
    )
    sentinels = query_terms.sparkSession.range(num_blocks).select(
        lit(_ROSTER).alias("term"), col("id").alias("block")
    )
    return block_terms.unionByName(sentinels, allowMissingColumns=True)


def _split_into_shards(batches: Batches, shard_bytes: int) -> Iterator[Batches]:
    """Split a partition into shards of about ``shard_bytes``. A minimum row size prevents document number overflow."""
    min_row_bytes = shard_bytes // np.iinfo(_DOC_NUMBER).max + 1

    def assign_shards() -> Batches:
        byte_offset = 0
        for batch in slice_text_batches(batches):
            sizes = (
                pc.binary_length(batch["text"])
                .to_numpy()
                .astype(np.int64)
                .clip(min_row_bytes)
            )
            yield batch.append_column(
                "run", pa.array((byte_offset + sizes.cumsum() - sizes) // shard_bytes)
            )
            byte_offset += sizes.sum()

    return (shard for _, shard in group_sorted_batches(assign_shards(), "run"))


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array | None
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the term, row index and term frequency of each posting, and the length of each text in terms."""
    normalized = [
        text.translate(_FOLDED) for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    words = Words.of(pa.array(normalized, pa.large_binary()).view(pa.large_string()))
    postings = words.codes * len(texts) + words.rows
    if vocabulary is not None:
        postings = postings[
            pc.is_in(words.spellings, vocabulary).to_numpy(zero_copy_only=False)[
                words.codes
            ]
        ]
    postings, term_freqs = np.unique(postings, return_counts=True)
    codes, rows = np.divmod(postings, len(texts))
    unique_codes, codes = np.unique(codes, return_inverse=True)
    terms = pa.DictionaryArray.from_arrays(
        codes.astype(np.int32), words.spellings.take(unique_codes)
    )
    return terms, rows, term_freqs, np.bincount(words.rows, minlength=len(texts))


def _index_shard(
    shard: Batches,
    bm25: BM25Params,
    num_docs: int,
    total_terms: int,
    vocabulary: pa.Array | None,
) -> pa.Table:
    """Build the index rows for one shard. Documents are numbered in ``doc_id`` order, which is used to break ties."""
    shard_docs, posting_batches = [], []
    for batch in shard:
        terms, rows, term_freqs, lengths = _count_terms(batch["text"], vocabulary)
        norms = np.array(
            [
                bm25.length_norm(length, num_docs, total_terms)
                for length in lengths.tolist()
            ]
        )
        impacts = bm25.impacts(term_freqs, norms[rows])
        posting_batches.append(
            pa.record_batch(
                {
                    "term": terms,
                    "row": rows + sum(map(len, shard_docs)),
                    "impact": impacts,
                }
            )
        )
        shard_docs.append(batch.select(["doc_id", "place"]))
    shard_docs = pa.Table.from_batches(shard_docs)
    postings = pa.Table.from_batches(posting_batches)
    id_order = pc.sort_indices(shard_docs["doc_id"]).to_numpy()
    terms = postings["term"].combine_chunks()
    impacts = postings["impact"].to_numpy()
    order = np.argsort(
        (terms.indices.to_numpy().astype(np.int64) << 32) - impacts, kind="stable"
    )
    # The last row is the sentinel that holds the document ids; its posting list is empty.
    lengths = np.bincount(terms.indices, minlength=len(terms.dictionary) + 1)
    id_offsets = np.append(np.zeros(len(lengths), np.int32), np.int32(len(shard_docs)))
    return pa.table(
        {
            "shard": pa.repeat(shard_docs["place"][0], len(lengths)),
            "term": pa.concat_arrays([terms.dictionary, pa.array([_ROSTER])]),
            "length": lengths,
            "docs": pack_binary(
                np.argsort(id_order).astype(_DOC_NUMBER)[
                    postings["row"].to_numpy()[order]
                ],
                lengths,
            ),
            "impacts": pack_binary(impacts[order].astype(_IMPACT), lengths),
            "doc_ids": pa.ListArray.from_arrays(
                id_offsets, shard_docs["doc_id"].combine_chunks().take(id_order)
            ),
        }
    )


def _search_shard(rows: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` documents in one shard for each query in one block."""
    doc_ids = pc.list_flatten(rows["doc_ids"]).combine_chunks()
    lengths = rows["length"].to_numpy()
    lists = PostingLists(
        docs=np.frombuffer(b"".join(rows["docs"].to_pylist()), _DOC_NUMBER),
        impacts=np.frombuffer(b"".join(rows["impacts"].to_pylist()), _IMPACT),
        starts=lengths.cumsum() - lengths,
        ends=lengths.cumsum(),
        weights=rows["weight"].fill_null(0).to_numpy(),
    )
    items = rows["items"].combine_chunks()
    pairs = pa.table(
        {
            "item_id": items.flatten().field("item_id"),
            "row": pc.list_parent_indices(items),
        }
    )
    queries = pairs.group_by("item_id", use_threads=False).aggregate([("row", "list")])
    results = [
        top_documents(lists.only(indices.values.to_numpy()), len(doc_ids), k)
        for indices in queries["row_list"]
    ]
    docs = pa.array([hits.docs for hits in results], pa.list_(pa.int64()))
    scores = pa.array([hits.scores for hits in results], docs.type)
    item_ids = queries["item_id"].take(pc.list_parent_indices(docs))
    return pa.table(
        {
            "item_id": item_ids,
            "doc_id": doc_ids.take(docs.flatten()),
            "score": scores.flatten(),
        }
    )
