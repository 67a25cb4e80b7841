"""Classification metrics for model predictions at the decision threshold.

Inputs have ``label`` and ``target_probability`` columns, and ``group_by`` lists the grouping columns, such as model,
day or condition. Target is the positive class.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from echosift.functions.labels import (
    calls_target,
    has_label,
    has_probability,
    is_labelled,
)
from echosift.functions.numbers import ratio_or_zero
from echosift.operators.layout import alias_columns
from echosift.schema import CLUTTER, TARGET

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
THRESHOLD_METRICS = ("accuracy", "precision", "recall", "f1")


def filter_evaluable_scores(scores: DataFrame) -> DataFrame:
    """Keep the scores that have both a ground-truth label and a valid probability."""
    return scores.filter(is_labelled() & has_probability())


def confusion_matrix(scores: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count true and false negatives and positives in a batch or streaming DataFrame."""
    actual = has_label(TARGET)
    predicted = calls_target()
    conditions = {
        "tn": ~actual & ~predicted,
        "fp": ~actual & predicted,
        "fn": actual & ~predicted,
        "tp": actual & predicted,
    }
    return (
        filter_evaluable_scores(scores)
        .groupBy(*group_by)
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )


def with_metrics(confusion: DataFrame) -> DataFrame:
    """Add ``row_count``, accuracy, precision, recall and F1 to confusion counts. A zero denominator gives 0."""
    tn, fp, fn, tp = map(col, CONFUSION_COLUMNS)
    row_count = tn + fp + fn + tp
    overall = {"row_count": row_count, "accuracy": ratio_or_zero(tp + tn, row_count)}
    return confusion.withColumns(overall | _class_metrics(tp, fp, fn))


def binary_metrics(scores: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and the metrics derived from them."""
    return with_metrics(confusion_matrix(scores, group_by))


def classification_report(confusion: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute per-class precision, recall, F1 and support from confusion counts, with macro and weighted averages."""
    tn, fp, fn, tp = map(col, CONFUSION_COLUMNS)
    clutter = _class_metrics(tn, fn, fp)
    target = _class_metrics(tp, fp, fn)
    clutter_count, target_count = tn + fp, tp + fn
    row_count = clutter_count + target_count
    macro = {name: (clutter[name] + target[name]) / 2 for name in target}
    weighted = {
        name: (clutter[name] * clutter_count + target[name] * target_count) / row_count
        for name in target
    }

    def build_entry(name: str, metrics: dict[str, Column], support: Column) -> Column:
        return struct(
            lit(name).alias("entry"), *alias_columns(metrics), support.alias("support")
        )

    entries = array(
        build_entry(CLUTTER, clutter, clutter_count),
        build_entry(TARGET, target, target_count),
        build_entry("macro avg", macro, row_count),
        build_entry("weighted avg", weighted, row_count),
    )
    return confusion.select(
        *group_by, inline(entries), ((tp + tn) / row_count).alias("accuracy")
    )


def prediction_summary(scores: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count target predictions, clutter predictions and invalid probabilities. Labels are not required."""
    is_valid = coalesce(has_probability(), lit(False))
    return scores.groupBy(*group_by).agg(
        count("*").alias("total_rows"),
        count_if(is_valid & calls_target()).alias("predicted_targets"),
        count_if(is_valid & ~calls_target()).alias("predicted_clutter"),
        count_if(~is_valid).alias("invalid_rows"),
    )


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
