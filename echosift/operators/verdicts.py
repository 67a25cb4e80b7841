"""Aggregate the model score log by detection, track and operating condition."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from echosift.functions.features import range_features
from echosift.functions.labels import (
    calls_target,
    confidence,
    has_probability,
    label_for,
    prediction,
)
from echosift.operators.layout import alias_columns
from echosift.operators.metrics import CONFUSION_COLUMNS, confusion_matrix

# The two production models, as a mapping from output column prefix to model name in the score log.
MAIN_MODELS = {"boosted": "boosted_v1", "forest": "forest_v1"}


def with_score_day(score_log: DataFrame) -> DataFrame:
    """Add ``scored_on``, the UTC date of each score."""
    return score_log.withColumn("scored_on", col("scored_at").cast("date"))


def model_agreement(
    score_log: DataFrame, models: Mapping[str, str] = MAIN_MODELS
) -> DataFrame:
    """Compare two models' latest predictions for each detection. ``models_agree`` is null if either is missing."""
    latest_scores = {
        prefix: _latest_probability(col("model_name") == name)
        for prefix, name in models.items()
    }
    predictions = {}
    for prefix in models:
        predictions |= {
            f"{prefix}_prediction": prediction(prefix),
            f"{prefix}_confidence": confidence(prefix),
        }
    first_is_target, second_is_target = map(calls_target, models)
    return (
        score_log.filter(col("model_name").isin(*models.values()) & has_probability())
        .groupBy("detection_id")
        .agg(*alias_columns(latest_scores))
        .select(
            "detection_id",
            *alias_columns(predictions),
            (first_is_target == second_is_target).alias("models_agree"),
        )
    )


def track_verdicts(score_log: DataFrame, detections: DataFrame) -> DataFrame:
    """Classify each track per model by majority vote over its detections' latest scores. Ties resolve to clutter."""
    latest_scores = (
        score_log.filter(has_probability())
        .groupBy("detection_id", "model_name")
        .agg(_latest_probability(lit(True)).alias("target_probability"))
    )
    scored_count = count("*")
    target_votes = count_if(calls_target())
    return (
        latest_scores.join(
            detections.select("detection_id", "track_id").dropna(), "detection_id"
        )
        .groupBy("track_id", "model_name")
        .agg(
            scored_count.alias("scored_rows"),
            target_votes.alias("target_votes"),
            avg("target_probability").alias("mean_probability"),
            label_for(2 * target_votes > scored_count).alias("verdict"),
        )
    )


def metrics_by_condition(score_log: DataFrame, detections: DataFrame) -> DataFrame:
    """Compute detection and false alarm rates by model, range bin and the ``sea_state`` of conformed detections.

    Scores are pre-aggregated, so a repeatedly scored detection contributes only one row per model to the join.
    """
    conditions = detections.select(
        "detection_id", "sea_state", range_features()["range_bin"].alias("range_bin")
    )
    tn, fp, fn, tp = map(col, CONFUSION_COLUMNS)
    return (
        confusion_matrix(score_log, ["detection_id", "model_name"])
        .join(conditions, "detection_id", "left")
        .groupBy("model_name", "sea_state", "range_bin")
        .agg(*(F.sum(column).alias(column) for column in CONFUSION_COLUMNS))
        .withColumns(
            {
                "detection_rate": try_divide(tp, tp + fn),
                "false_alarm_rate": try_divide(fp, fp + tn),
            }
        )
    )


def _latest_probability(predicate: Column) -> Column:
    return max_by(
        "target_probability", when(predicate, struct("scored_at", "score_id"))
    )
