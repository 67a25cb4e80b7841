"""Data quality checks that count malformed CSV records, whose values would otherwise be silently read as nulls."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, left, lit, struct, when

from echosift.functions.times import parse_iso
from echosift.schema import DETECTION_TYPES, EXCHANGE_COLUMN_NAMES
from echosift.sources import files
from echosift.sources.datasets import CSV_DIALECT, is_csv

FIELD_COUNT = "field_count"
POLICIES = ("warn", "fail", "ignore")

_MAX_EXAMPLE_CHARS = 200
_LOG = logging.getLogger(__name__)


class FaultSummary(NamedTuple):
    """The number of records with a given fault, plus a truncated example cell or record and its source file."""

    records: int
    file: str
    example: str


@dataclass(frozen=True)
class CsvAudit:
    """Audit result. ``faults`` is keyed by column or `FIELD_COUNT`; ``spoiled`` counts each malformed record once."""

    records: int
    spoiled: int
    faults: dict[str, FaultSummary]

    def __str__(self) -> str:
        lines = (
            f"  {name}: {count}, such as {text!r} in {file}"
            for name, (count, file, text) in self.faults.items()
        )
        return "\n".join(
            [f"{self.spoiled} of {self.records} records are spoiled.", *lines]
        )


def audit_csv(spark: SparkSession, path: str, multi_line: bool = False) -> CsvAudit:
    """Count malformed records in one scan of CSV files that share a header, parsing them as `read_dataset` does.

    A record is malformed if its field count differs from the header's or a cell cannot be parsed as its column's type,
    including invalid timestamps. Empty cells are missing values, not faults. Only the aggregates are shuffled.
    """
    path = files.resolve_committed_path(spark, path)
    options = {
        **CSV_DIALECT,
        "multiLine": multi_line or files.exists(spark, f"{path}/{files.OUTPUT_MARKER}"),
    }
    header = spark.read.options(**options).csv(path).columns
    raw_columns = {name: f"cell_{index}" for index, name in enumerate(header)}
    schema = ", ".join(
        f"{name} string" for name in [*raw_columns.values(), "misshapen"]
    )
    raw_df = spark.read.options(**options).csv(
        path, schema, columnNameOfCorruptRecord="misshapen"
    )
    # Spark only checks the field count when no column is pruned, so rebuild the record text from all columns.
    faults = {
        FIELD_COUNT: when(
            col("misshapen").isNotNull(), concat_ws(",", *raw_columns.values())
        )
    }
    for name in DETECTION_TYPES:
        if raw_column := raw_columns.get(
            name, raw_columns.get(EXCHANGE_COLUMN_NAMES.get(name))
        ):
            faults[name] = when(
                _parse_cell(name, col(raw_column)).isNull(), col(raw_column)
            )
    examples = (
        left(text, lit(_MAX_EXAMPLE_CHARS)).alias(name) for name, text in faults.items()
    )
    faults_df = raw_df.select("_metadata.file_path", *examples)
    total, malformed, *stats = faults_df.agg(
        F.count("*"), F.count(coalesce(*faults)), *map(_summarize_fault, faults)
    ).first()
    summaries = {
        name: FaultSummary(count, *example)
        for name, (count, example) in zip(faults, stats)
        if count
    }
    return CsvAudit(total, malformed, summaries)


def validate_dataset(
    spark: SparkSession, path: str, multi_line: bool = False, policy: str = "warn"
) -> None:
    """Warn or raise ``ValueError`` on malformed CSV records, per ``policy``. Parquet is typed, so it is skipped."""
    if policy not in POLICIES:
        raise ValueError(f"The policy {policy!r} is unknown. Choose from {POLICIES}.")
    if policy == "ignore" or not is_csv(path):
        return
    audit = audit_csv(spark, path, multi_line)
    if audit.spoiled and policy == "fail":
        raise ValueError(f"In {path}, {audit}")
    if audit.spoiled:
        _LOG.warning("In %s, %s", path, audit)


def _parse_cell(name: str, cell: Column) -> Column:
    return parse_iso(cell) if name == "ts_iso" else cell.try_cast(DETECTION_TYPES[name])


def _summarize_fault(fault: str) -> Column:
    example = F.min(when(col(fault).isNotNull(), struct("file_path", fault)))
    return struct(F.count(fault).alias("records"), example.alias("first"))
