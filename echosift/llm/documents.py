"""Document keys for joining decisions back to their source rows.

Operators make decisions on narrow rows that carry only the document key: the id and a digest of the text. Rows with
the same id but different text are distinct, and rows that share both count as one document. Null ids sort last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

KEY = ["id", "digest"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_ID = 2**63 - 1


def key_columns() -> list[Column]:
    """Derive the `KEY` columns from ``doc_id`` and ``text``. Neither key column is ever null."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("id"),
        xxhash64("text").alias("digest"),
    ]


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the key columns and nest the original columns in the struct ``row`` to avoid name collisions."""
    return docs.select(*key_columns(), struct("*").alias("row"))


def unpack_with_text(df: DataFrame) -> DataFrame:
    """Flatten ``row``, replacing its text with the top-level ``text`` column and recomputing ``n_chars`` if present."""
    row = col("row").withField("text", col("text"))
    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        row = row.withField(
            "n_chars", length("text").cast(row_schema["n_chars"].dataType)
        )
    return df.select(row.alias("row")).select("row.*")


def estimate_num_buckets(
    docs: DataFrame, bucket_bytes: int, multiple_of: int = 1
) -> int:
    """Estimate how many buckets of about ``bucket_bytes`` are needed to hold the texts."""
    total_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 64)).first()[0] or 0
    )
    return multiple_of * (total_bytes // (bucket_bytes * multiple_of) + 1)


def assign_random_bucket(num_buckets: int) -> Column:
    """Hash each document into one of ``num_buckets`` buckets, independently of the cluster and row order."""
    return pmod(xxhash64("doc_id", "text"), lit(num_buckets))
