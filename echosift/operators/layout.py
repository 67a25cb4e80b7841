"""Helpers for projecting, reshaping and fingerprinting DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnull,
    lit,
    posexplode,
    xxhash64,
)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [column.alias(name) for name, column in columns.items()]


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, but does not inline generator output.
    """
    return df.withColumn(name, explode(array(value)))


def table_digest(df: DataFrame) -> str:
    """Return a fingerprint of the schema and data, independent of column order, row order and partitioning."""
    values = [df[f"`{name}`"] for name in sorted(df.columns)]
    # xxhash64 skips nulls, so include a null flag for each column.
    hashes = xxhash64(lit(str(sorted(df.dtypes))), *values, *map(isnull, values))
    return "{}:{}".format(
        *df.agg(count("*"), F.sum(hashes.cast("decimal(28, 0)"))).first()
    )


def melt(
    df: DataFrame, id_columns: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``value_columns`` to one row per non-null ``value``, with its source position as ``column_index``.

    An integer is much cheaper to group, join and shuffle than a column name. :func:`melted_name` restores the name.
    """
    melted = df.select(
        *id_columns, posexplode(array(*value_columns)).alias("column_index", "value")
    )
    return melted.filter(col("value").isNotNull())


def melted_name(value_columns: Sequence[str]) -> Column:
    """Return the source column name of a melted row."""
    return lit(list(value_columns))[col("column_index")]
