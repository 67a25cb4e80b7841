"""Metrics over all thresholds: ROC and precision-recall curves, AUC and operating points.

Scores are neither rounded nor binned. Rows are aggregated by score before sorting, and each model's thresholds
are distributed across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    posexplode_outer,
    struct,
    try_divide,
    when,
)

from echosift.functions.labels import has_label
from echosift.operators.layout import alias_columns
from echosift.operators.metrics import (
    THRESHOLD_METRICS,
    binary_metrics,
    filter_evaluable_scores,
)
from echosift.operators.ordering import (
    SLICE_COLUMN,
    SlicedOrder,
    group_sum,
    row_number,
    running_sum,
)
from echosift.operators.quantiles import sketched_quantiles
from echosift.operators.skew import null_safe_join
from echosift.schema import CLUTTER, TARGET
from echosift.session import materialize

METRICS = (*THRESHOLD_METRICS, "roc_auc")
FALSE_ALARMS_PER_THOUSAND = (1, 10, 100)


def roc_auc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per group, or null if either class is missing.

    AUC is the fraction of target-clutter pairs in which the target scores higher, with ties counting as half.
    Pairs are never materialized: concordant pairs are counted per score, then per slice, then per group.
    """
    df = filter_evaluable_scores(scores).withColumn("is_target", has_label(TARGET))
    score_column = "target_probability"
    counts = SlicedOrder.sampled(df, by, [score_column]).sliced(
        _with_tied_wins(_class_counts(df, by, score_column))
    )
    return merge_auc_counts(
        merge_auc_counts(counts, [*by, SLICE_COLUMN], score_column), by, SLICE_COLUMN
    ).select(
        *by,
        col("targets").alias("target_rows"),
        col("clutter").alias("clutter_rows"),
        auc_from_counts().alias("roc_auc"),
    )


def evaluate(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group with its confusion counts and all five metrics."""
    return null_safe_join(
        binary_metrics(scores, by), roc_auc(scores, by).select(*by, "roc_auc"), by
    )


def with_best_model_flag(metrics: DataFrame, model_column: str) -> DataFrame:
    """Add ``is_best`` to flag the most accurate model, breaking ties by ascending name."""
    metrics = materialize(metrics)
    best_model = metrics.agg(
        min_by(model_column, struct(-col("accuracy"), model_column))
    )
    return metrics.withColumn("is_best", col(model_column) == best_model.scalar())


def model_comparison(scores: DataFrame, model_column: str) -> DataFrame:
    """Return one row per model and metric, with the most accurate model flagged."""
    metrics = with_best_model_flag(evaluate(scores, [model_column]), model_column)
    unpivoted = metrics.unpivot(
        [model_column, "row_count", "is_best"], list(METRICS), "metric", "metric_value"
    )
    return unpivoted.select(
        model_column, "metric", "metric_value", "row_count", "is_best"
    )


def roc_curve(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute false and true positive rates at each distinct score, highest first. Point 0 is the origin."""
    return threshold_curve(scores, by).drop("precision", "recall")


def precision_recall_curve(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision and recall at each distinct score, highest first. Point 0 has precision 1 and recall 0."""
    return threshold_curve(scores, by).drop("fpr", "tpr")


def threshold_curve(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the columns of both `roc_curve` and `precision_recall_curve` in a single scan."""
    true_positives = col("flagged_targets")
    false_positives = col("flagged_clutter")
    rates = {
        "fpr": try_divide(false_positives, "clutter_rows"),
        "tpr": try_divide(true_positives, "target_rows"),
        "precision": true_positives / (true_positives + false_positives),
        "recall": coalesce(try_divide(true_positives, "target_rows"), lit(1.0)),
    }
    return _build_curve(
        _cumulative_threshold_counts(scores, by),
        by,
        rates,
        origin={"fpr": 0.0, "tpr": 0.0, "precision": 1.0, "recall": 0.0},
    )


def operating_thresholds(
    scores: DataFrame,
    by: Sequence[str],
    limits: Sequence[int] = FALSE_ALARMS_PER_THOUSAND,
) -> DataFrame:
    """Find the lowest threshold that satisfies each limit on false alarms per thousand clutter rows."""
    point = struct(
        "threshold",
        (col("flagged_clutter") / col("clutter_rows")).alias("false_alarm_rate"),
        (col("flagged_targets") / col("target_rows")).alias("detection_rate"),
    )
    candidate = when(
        1000 * col("flagged_clutter")
        <= col("limit_per_thousand") * col("clutter_rows"),
        point,
    )
    # Neither rate decreases as the threshold falls, so the minimum threshold and maximum rates come from one point.
    rates = {
        name: coalesce(F.max(candidate[name]), lit(0.0))
        for name in ("false_alarm_rate", "detection_rate")
    }
    return (
        _cumulative_threshold_counts(scores, by)
        .filter((col("target_rows") > 0) & (col("clutter_rows") > 0))
        .withColumn("limit_per_thousand", explode(lit(list(limits))))
        .groupBy(*by, "limit_per_thousand")
        .agg(F.min(candidate["threshold"]).alias("threshold"), *alias_columns(rates))
    )


def roc_auc_approx(
    scores: DataFrame, by: Sequence[str], max_error: float = 0.005
) -> DataFrame:
    """Approximate ROC AUC to within ``max_error`` in one pass that shuffles only quantile sketches.

    Each class is approximated by evenly spaced quantiles. The AUC error is bounded by the errors of the two CDFs,
    and each of those by half a quantile step plus the sketch's rank error, regardless of the score distribution.
    Steps and sketches are sized so that each of these four terms is a fifth of ``max_error``.
    """
    num_quantiles = round(2.5 / max_error)
    class_scores = {
        label: when(has_label(label), col("target_probability"))
        for label in (TARGET, CLUTTER)
    }
    probabilities = [(i + 0.5) / num_quantiles for i in range(num_quantiles)]
    sketches = sketched_quantiles(
        filter_evaluable_scores(scores), by, class_scores, probabilities, max_error / 5
    ).select(
        *by,
        *(col(f"{label}.count").alias(f"{label}_rows") for label in class_scores),
        concat(*(f"{label}.quantiles" for label in class_scores)).alias("stand_ins"),
    )
    group_keys = [*by, "target_rows", "clutter_rows"]
    quantiles = sketches.select(
        *group_keys, posexplode_outer("stand_ins").alias("place", "value")
    )
    counts = _class_counts(
        quantiles.withColumn("is_target", col("place") < num_quantiles),
        group_keys,
        "value",
    )
    return merge_auc_counts(_with_tied_wins(counts), group_keys, "value").select(
        *group_keys, auc_from_counts().alias("approx_auc")
    )


def merge_auc_counts(
    ranges: DataFrame, by: Sequence[str], order_by: str, also_sum: Sequence[str] = ()
) -> DataFrame:
    """Merge the ``targets``, ``clutter`` and ``wins`` (concordant pairs) counts of consecutive score ranges.

    In addition to the pairs within its own range, each target outranks all clutter in lower ranges.
    """
    window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    clutter_below = F.sum("clutter").over(window) - col("clutter")
    counts = ranges.withColumn(
        "wins", col("wins") + col("targets").cast("double") * clutter_below
    )
    return counts.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in ("targets", "clutter", "wins", *also_sum))
    )


def auc_from_counts() -> Column:
    """Return an expression that computes ROC AUC from merged counts."""
    return try_divide("wins", col("targets").cast("double") * col("clutter"))


def _class_counts(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    is_target = col("is_target")
    return df.groupBy(*by, column).agg(
        count_if(is_target).alias("targets"), count_if(~is_target).alias("clutter")
    )


def _with_tied_wins(counts: DataFrame) -> DataFrame:
    return counts.withColumn("wins", col("targets") / 2 * col("clutter"))


def _cumulative_threshold_counts(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """For each distinct score, compute its descending rank, per-class counts at or above it, and class totals."""
    df = filter_evaluable_scores(scores).select(
        *by,
        has_label(TARGET).alias("is_target"),
        (-col("target_probability")).alias("descending"),
    )
    cumulative = SlicedOrder.sampled(df, by, ["descending"]).scan(
        _class_counts(df, by, "descending"),
        point_index=row_number(),
        flagged_targets=running_sum(col("targets")),
        flagged_clutter=running_sum(col("clutter")),
        target_rows=group_sum(col("targets")),
        clutter_rows=group_sum(col("clutter")),
    )
    return cumulative.withColumn("threshold", F.abs("descending"))


def _build_curve(
    thresholds: DataFrame,
    by: Sequence[str],
    rates: dict[str, Column],
    origin: dict[str, float],
) -> DataFrame:
    point = struct("point_index", "threshold", *alias_columns(rates))
    origin_fields = {"point_index": 0, "threshold": None, **origin}
    origin_point = struct(
        *(lit(value).alias(name) for name, value in origin_fields.items())
    )
    points = when(col("point_index") == 1, array(origin_point, point)).otherwise(
        array(point)
    )
    return thresholds.select(*by, inline(points))
