"""Streaming jobs for the scores produced by deployed models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence

from echosift.functions.labels import has_probability, prediction
from echosift.functions.times import seconds, time_slot
from echosift.operators.metrics import binary_metrics
from echosift.operators.verdicts import MAIN_MODELS, with_score_day
from echosift.streaming.runner import AppendJob, UpsertJob

PAIRING_WINDOW_SECONDS = 60


def model_metrics(feed: DataFrame, output: str) -> UpsertJob:
    """Build a job that maintains each model's daily confusion counts and metrics. Late scores update earlier days."""
    key = ["model_name", "scored_on"]
    return UpsertJob(
        binary_metrics(with_score_day(feed), key).drop("row_count"), output, key
    )


def model_agreement(
    feed: DataFrame,
    output: str,
    models: Mapping[str, str] = MAIN_MODELS,
    within_seconds: int = PAIRING_WINDOW_SECONDS,
) -> AppendJob:
    """Build a job that joins two models' scores for a detection within a time window and flags if predictions agree.

    The join key includes a time bucket, so a frequently rescored detection is spread across tasks and each score is
    only compared with scores close to it in time.
    """

    def select_model_scores(prefix: str) -> DataFrame:
        return feed.filter(
            (col("model_name") == models[prefix]) & has_probability()
        ).select(
            "detection_id",
            col("score_id").alias(f"{prefix}_score_id"),
            col("scored_at").alias(f"{prefix}_at"),
            prediction().alias(f"{prefix}_prediction"),
        )

    left, right = models
    tolerance = seconds(within_seconds)
    slot_seconds = 4 * within_seconds + 1
    time_bounds = col(f"{left}_at") - tolerance, col(f"{left}_at") + tolerance
    slots = sequence(*(time_slot(bound, slot_seconds) for bound in time_bounds))
    left_scores = select_model_scores(left).withColumn("slot", explode(slots))
    right_scores = select_model_scores(right).withColumn(
        "slot", time_slot(col(f"{right}_at"), slot_seconds)
    )
    predictions = [col(f"{prefix}_prediction") for prefix in models]
    pairs = (
        left_scores.join(right_scores, ["detection_id", "slot"])
        .filter(col(f"{right}_at").between(*time_bounds))
        .select(
            *(f"{prefix}_score_id" for prefix in models), "detection_id", *predictions
        )
        .withColumn("models_agree", predictions[0] == predictions[1])
    )
    return AppendJob(pairs, output)
