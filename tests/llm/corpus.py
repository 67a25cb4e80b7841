"""Small synthetic corpora for tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "th er on an ing ble wh ou st ly",
    "bb": "sch ein ung keit zu ü pf ach ber tz",
}
STOP_WORDS = {
    "aa": "the of and to in is that it was for",
    "bb": "der die und von den mit das ist des sich",
}
# Column names that operators use internally and that may collide with input columns.
CLASHING_COLUMNS = "id digest row hash count node lines removed kept component_id block epoch position pool copy start edits"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, length: int = 120, lang: str = "aa") -> str:
    rng = random.Random(f"{lang}{seed}")
    syllables = SYLLABLES[lang].split()
    stop_words = STOP_WORDS[lang].split()

    def generate_word() -> str:
        content_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return (rng.choice(stop_words) if rng.random() < 0.35 else content_word) + (
            "." if rng.random() < 0.08 else ""
        )

    return " ".join(generate_word() for _ in range(length))


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame through Arrow, so that scanning it does not start a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of ID, text and, optionally, language and source."""
    full_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return frame(spark, full_rows, SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in CLASHING_COLUMNS.split()}
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty, blank and very long texts, a duplicate row and a duplicate ID."""
    long_text = "\n".join(prose(seed, 12) for seed in range(5000, 11_000))
    return [
        (9000, None, None, None),
        (9001, "", "aa", "web"),
        (9002, " \t\r\n\n", "aa", None),
        (9003, long_text, "aa", "books"),
        (9004, prose(9004), None, "web"),
        (9005, prose(9005), "aa", "web"),
        (9005, prose(9005), "aa", "web"),
        (9005, prose(9006), "aa", "web"),
        (None, prose(9007), "aa", "web"),
        (-9008, "İǅ ÀΣ \U0001f600 é ́x\x00 \x1c\x85 漢字", "aa", "web"),
    ]


def connected_components(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component, using union-find."""
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]
