"""Measure data drift between live radar returns and the training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from echosift.operators.layout import melt, melted_name, alias_columns
from echosift.operators.ordering import (
    SlicedOrder,
    group_sum,
    last_non_null,
    running_sum,
)
from echosift.schema import MEASUREMENTS
from echosift.session import materialize

ALL_DAYS = "all"


def measurement_drift(training: DataFrame, live: DataFrame) -> DataFrame:
    """Compute each measurement's exact Kolmogorov-Smirnov distance, per UTC day of ``live`` and overall (``all``).

    The maximum difference between the two CDFs occurs at or just before a live value. The first scan therefore ranks
    live values against the training values, which are read once regardless of the number of days, and the second
    ranks them within their period. Equal values are aggregated before sorting.
    """
    periods = array_compact(array(lit(ALL_DAYS), col("ts").cast("date").cast("string")))
    live_values = live.withColumn("period", explode(periods)).select(
        "period", posexplode(array(*MEASUREMENTS))
    )
    # Training rows have a null period, so they sort before live rows with the same value.
    combined = melt(
        training.withColumn("period", lit(None).cast("string")),
        ["period"],
        MEASUREMENTS,
    ).union(live_values)
    counts = materialize(combined.groupBy("period", "column_index", "value").count())
    is_live = col("period").isNotNull()
    is_missing = col("value").isNull()
    zero_counts = live.sparkSession.range(len(MEASUREMENTS)).selectExpr(
        f"'{ALL_DAYS}'", "int(id)", "NULL", "0"
    )
    count_filters = {"live_count": ~is_missing, "live_missing": is_missing}
    live_counts = (
        counts.filter(is_live)
        .union(zero_counts)
        .groupBy("period", "column_index")
        .agg(
            *alias_columns(
                {
                    name: F.sum(col("count") * cond.cast("int"))
                    for name, cond in count_filters.items()
                }
            )
        )
    )
    training_counts = (
        counts.filter(~is_live)
        .groupBy("column_index")
        .agg(F.sum("count").alias("trained"))
    )
    return (
        live_counts.join(training_counts, "column_index", "left")
        .join(
            _ks_distances(counts.filter(~is_missing)),
            ["period", "column_index"],
            "left",
        )
        .withColumns(
            {
                "measurement": melted_name(MEASUREMENTS),
                "training_count": coalesce("trained", lit(0)),
            }
        )
        .select(
            "period", "measurement", "training_count", *count_filters, "ks_distance"
        )
    )


def _ks_distances(counts: DataFrame) -> DataFrame:
    is_training = col("period").isNull()
    count = col("count")
    training_count = when(is_training, count).otherwise(0)
    ranked = SlicedOrder.sampled(counts, ["column_index"], ["value", "period"]).scan(
        counts,
        up_to=running_sum(training_count),
        total=group_sum(training_count),
        nearest=last_non_null(when(is_training, struct("value", "count"))),
    )
    tie_count = when(
        col("nearest.value") == col("value"), col("nearest.count")
    ).otherwise(0)
    training_cdf = {
        "at": try_divide("up_to", "total"),
        "before": try_divide(col("up_to") - tie_count, "total"),
    }
    points = materialize(
        ranked.filter(~is_training).select(
            *counts.columns, *alias_columns(training_cdf)
        )
    )
    group_keys = ["period", "column_index"]
    cumulative = SlicedOrder.sampled(points, group_keys, ["value"]).scan(
        points, up_to=running_sum(count), total=group_sum(count)
    )
    cdf_diff = expr(
        "greatest(abs(at - up_to / total), abs(before - (up_to - count) / total))"
    )
    return cumulative.groupBy(*group_keys).agg(F.max(cdf_diff).alias("ks_distance"))
