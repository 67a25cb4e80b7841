"""Normalize, validate and union radar returns. Validation flags invalid rows instead of dropping them."""

from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, col, lit, size, when

from echosift.functions.numbers import finite_or_null
from echosift.functions.times import parse_iso
from echosift.operators.layout import with_column_computed_once
from echosift.schema import MEASUREMENTS

# Inclusive lower and upper bounds for each measurement.
MEASUREMENT_LIMITS = {
    "range_m": (500, 50000),
    "azimuth_deg": (0, 360),
    "elevation_deg": (-10, 10),
    "doppler_ms": (-50, 50),
    "rcs_dbsm": (-50, 60),
    "snr_db": (-10, 50),
}


def require_measurements(returns: DataFrame) -> None:
    """Raise ``ValueError`` listing any missing measurement columns."""
    missing = [name for name in MEASUREMENTS if name not in returns.columns]
    if missing:
        raise ValueError(
            f"The input lacks the measurement columns {missing}; it has {returns.columns}."
        )


def normalize_returns(returns: DataFrame) -> DataFrame:
    """Normalize radar returns to the schema that downstream operators expect. This is idempotent.

    Missing measurements become null, and ``ts_iso``, if present, is parsed into the UTC timestamp ``ts``.
    """
    require_measurements(returns)
    normalized = returns.withColumns(
        {name: finite_or_null(name) for name in MEASUREMENTS}
    )
    if "ts_iso" not in returns.columns:
        return normalized
    return (
        normalized.drop("ts")
        .withColumn("ts_iso", parse_iso(col("ts_iso")))
        .withColumnRenamed("ts_iso", "ts")
    )


def filter_timestamped(returns: DataFrame) -> DataFrame:
    """Filter normalized returns to those with a non-null event time."""
    return with_column_computed_once(returns, "ts", col("ts")).filter(
        col("ts").isNotNull()
    )


def deduplicate_deliveries(deliveries: DataFrame, *key: str) -> DataFrame:
    """Deduplicate identical deliveries that share a key, in a batch or streaming DataFrame.

    Duplicates are removed locally before the shuffle, so a heavily redelivered message cannot cause skew. Spark does
    this automatically for batch queries but not for streams, where each Arrow batch is deduplicated first.
    """
    if not deliveries.isStreaming:
        return deliveries.distinct()

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(
                {
                    **{name: batch[name] for name in key},
                    "row": np.arange(batch.num_rows),
                }
            )
            yield batch.take(
                keys.group_by(key, use_threads=False)
                .aggregate([("row", "min")])["row_min"]
                .to_numpy()
            )

    return deliveries.mapInArrow(deduplicate_batches, deliveries.schema).dropDuplicates(
        list(key)
    )


def validate_bounds(
    returns: DataFrame, limits: Mapping[str, tuple[float, float]] = MEASUREMENT_LIMITS
) -> DataFrame:
    """Add ``violations``, ``missing_values`` and ``is_valid`` to normalized returns."""
    out_of_range = {
        name: ~col(name).between(low, high) for name, (low, high) in limits.items()
    }
    missing = {name: col(name).isNull() for name in limits}
    flagged = returns.withColumns(
        {
            "violations": names_where(out_of_range),
            "missing_values": names_where(missing),
        }
    )
    return flagged.withColumn(
        "is_valid", size("violations") + size("missing_values") == 0
    )


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving their order."""
    return array_remove(
        array(*(when(cond, name).otherwise("") for name, cond in conditions.items())),
        "",
    )


def union_by_origin(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables by column name, tagging each row with its ``origin``. Missing columns are filled with null."""
    tagged = [
        table.select(lit(origin).alias("origin"), "*")
        for origin, table in tables.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)
