"""Query plans for reproducible splits, folds and samples of the detection archive."""

from pyspark.sql import DataFrame, SparkSession

from echosift.operators import splits
from echosift.schema import MEASUREMENTS
from echosift.sources.tables import labelled_detections, read_table


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled detections 80/20, preserving exact class proportions."""
    split_df = splits.stratified_split(
        labelled_detections(spark, data_dir), splits.HOLDOUT_RATIOS
    )
    return split_df.select("detection_id", "label", "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled detections 70/15/15, preserving exact class proportions."""
    return splits.stratified_split(labelled_detections(spark, data_dir)).select(
        "detection_id", "label", "split"
    )


def track_grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled detections 70/15/15 by track, so no vessel appears in both the training and test sets."""
    split_df = splits.track_grouped_split(labelled_detections(spark, data_dir))
    return split_df.select("detection_id", "track_id", "label", "group_label", "split")


def stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled detections to five stratified cross-validation folds."""
    return splits.stratified_kfold(labelled_detections(spark, data_dir)).select(
        "detection_id", "label", "fold"
    )


STRATIFIED_KFOLD_SQL = """
    SELECT detection_id, label, (ntile(5) OVER (PARTITION BY label ORDER BY detection_id) - 1)::INT AS fold
    FROM detections WHERE label IN ('target', 'clutter')"""


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 5,000 detections, the practical limit for a polar plot."""
    sample_df = splits.sample_rows(read_table(spark, data_dir, "detections"))
    return sample_df.select("draw", "detection_id", "track_id", *MEASUREMENTS, "label")


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all detections in a reproducible random order."""
    shuffled_df = splits.shuffle_rows(read_table(spark, data_dir, "detections"))
    return shuffled_df.select(
        "detection_id", "position", "track_id", *MEASUREMENTS, "label"
    )
