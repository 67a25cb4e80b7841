"""Predefined queries that run each corpus operator on a directory of tables.

The tables are ``documents``, ``embeddings``, ``pages`` and ``benchmark``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from echosift.llm.embedding_dedup import find_embedding_duplicates
from echosift.llm.language_id import LanguageIdentifier
from echosift.llm.lexical_search import search_documents
from echosift.llm.line_dedup import dedup_lines
from echosift.llm.masked_lm import MaskedLanguageModel
from echosift.llm.mixing import mix_sources
from echosift.llm.packing import pack_documents
from echosift.llm.quality import assess_quality
from echosift.llm.simhash import find_simhash_duplicates
from echosift.llm.surrogates import replace_personal_data
from echosift.llm.warc import base32_sha1, read_records, write_archives
from echosift.session import new_scratch_path
from echosift.sources.tables import read_table

SURROGATE_KEY_SETTING = "spark.echosift.surrogates.secret"
TOKENIZER_NAME = "word_bpe_49k.json"


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occurred earlier in the corpus from each document."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its connected component and a ``kept`` flag."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


EMBEDDING_DEDUP_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id AS a, b.vec_id AS b FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END
), reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, b FROM reach JOIN links ON other = a
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reach GROUP BY vec_id
"""


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, keyed by the session's `SURROGATE_KEY_SETTING` if set."""
    return replace_personal_data(
        read_table(spark, data_dir, "documents"),
        spark.conf.get(SURROGATE_KEY_SETTING, None),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, its distances from the nearest language and a ``kept`` flag."""
    return assess_quality(read_table(spark, data_dir, "documents"))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return find_simhash_duplicates(read_table(spark, data_dir, "documents"))


def temperature_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with near-uniform source weights and at most four epochs per source."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back through the index, and return each record's metadata."""
    archive_dir = new_scratch_path(spark, "warc")
    return read_records(
        write_archives(read_table(spark, data_dir, "pages"), archive_dir), archive_dir
    ).select(
        "page_id",
        octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


WARC_ROUND_TRIP_SQL = """
WITH stored AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        nullif(max(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string(list_transform(range(32), lambda i:
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * i + 1, 5))::INTEGER + 1]), '') AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM stored
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. About 20% of documents are ``held_out`` of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    predictions = LanguageIdentifier.train(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return MaskedLanguageModel.train(docs).score(docs)


def tiered_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 4,096 tokens and return each chunk's position and token ID checksum."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, to help detect benchmark contamination."""
    return search_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


RANKED_SEARCH_SQL = r"""
WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents UNION ALL SELECT false, item_id, text FROM benchmark
), terms AS MATERIALIZED (
    SELECT is_document, id, term, count(*) AS tf
    FROM (
        SELECT is_document, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts)
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf, count(*) OVER (PARTITION BY term) AS df,
        (sum(tf) OVER (PARTITION BY id))::BIGINT AS length, (sum(tf) OVER ())::BIGINT AS all_terms,
        (SELECT count(DISTINCT id) FROM terms WHERE is_document) AS all_documents
    FROM terms WHERE is_document
), scores AS (
    SELECT id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * length * all_documents // all_terms))))::BIGINT AS score
    FROM postings JOIN (SELECT id, term FROM terms WHERE NOT is_document) USING (term)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and add ``ids_crc32``. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    chunks = pack_documents(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    )
    leading_cols = [
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return chunks.select(*leading_cols, "window", "step_id", "rank", "copy", "ids")
