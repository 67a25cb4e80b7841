"""Batch scoring of uploaded CSV files with a saved model."""

from pyspark.sql import DataFrame

from echosift.jobs.reports import JSON_OPTIONS
from echosift.ml.classifier import DetectionClassifier
from echosift.operators.metrics import prediction_summary
from echosift.session import materialize
from echosift.sources.datasets import csv_writer
from echosift.sources.files import replacing
from echosift.sources.uploads import Uploads, parse_uploads, get_upload_status

# Maps internal column names to output CSV headers.
RESULT_NAMES = {
    "row_index": "Index",
    "track_id": "TrackID",
    "prediction": "Prediction",
    "confidence": "Confidence",
    "target_probability": "Target_Probability",
}
_RECORD_KEY = ("upload_id", "row_index")


def score_uploads(
    uploads: Uploads,
    models_dir: str,
    output_dir: str,
    model_name: str | None = None,
    folder_per_upload: bool = False,
) -> DataFrame:
    """Score each record independently with a model from ``models_dir``, defaulting to the primary model.

    Writes a few large CSV files to ``results`` under ``output_dir``, sorted by upload and row index, with ``upload_id``
    as the first column. For a small number of uploads, ``folder_per_upload`` partitions them into
    ``results/upload_id=<id>`` instead. Per-upload counts are written to ``summary`` as JSON Lines, including for files
    that could not be scored.
    """
    spark = uploads.files.sparkSession
    classifier = DetectionClassifier.load(spark, models_dir).for_lone_returns()
    scored_df = materialize(
        classifier.score(parse_uploads(uploads), model_name).select(
            "upload_id", *RESULT_NAMES
        )
    )

    with replacing(spark, f"{output_dir}/results") as staging_dir:
        writer = csv_writer(
            scored_df.orderBy(*_RECORD_KEY).withColumnsRenamed(RESULT_NAMES)
        )
        writer.save(staging_dir, partitionBy="upload_id" if folder_per_upload else None)

    prediction_counts = prediction_summary(scored_df, ["upload_id"]).select(
        "upload_id", "predicted_targets", "predicted_clutter"
    )
    with replacing(spark, f"{output_dir}/summary") as staging_dir:
        get_upload_status(uploads).join(prediction_counts, "upload_id", "left").fillna(
            0
        ).write.options(**JSON_OPTIONS).json(staging_dir)
    return scored_df
