"""Evaluate saved models on labelled detections collected after training."""

from pyspark.sql import DataFrame, SparkSession

from echosift.functions.labels import is_labelled
from echosift.jobs import reports
from echosift.ml.classifier import DetectionClassifier
from echosift.operators.curves import METRICS, evaluate
from echosift.operators.metrics import CONFUSION_COLUMNS
from echosift.session import materialize
from echosift.sources import files
from echosift.sources.datasets import read_dataset


def run_evaluation(
    spark: SparkSession,
    models_dir: str,
    dataset_path: str,
    output_dir: str,
    multi_line: bool = False,
) -> DataFrame:
    """Evaluate each model in ``models_dir`` on the labelled rows of a dataset. Returns one row per model.

    Nothing is refitted: track statistics come from these rows, and sectors and scaling from the saved models. Writes
    ``report.json`` and ``summary.txt`` to ``output_dir``. Raises ``ValueError`` if no model is found.
    """
    classifier = DetectionClassifier.load(spark, models_dir)
    if not classifier.is_fitted:
        raise ValueError(f"There is no saved model in {models_dir}.")
    scored_df = classifier.score_all(
        read_dataset(spark, dataset_path, multi_line).filter(is_labelled())
    )
    metrics_df = materialize(
        evaluate(
            materialize(scored_df.select("model", "label", "target_probability")),
            ["model"],
        )
    )
    metrics = reports.metrics_report(metrics_df)
    report = {
        "written_at": files.now_iso(),
        "models": models_dir,
        "dataset": dataset_path,
        "test": metrics,
    }
    files.write_json(spark, f"{output_dir}/report.json", report)
    files.write_text(
        spark, f"{output_dir}/summary.txt", reports.text_summary(metrics, {})
    )
    return metrics_df.selectExpr(
        "model",
        "row_count AS test_rows",
        "tp + fn AS test_targets",
        *CONFUSION_COLUMNS,
        *METRICS,
    )
