"""Query plans for evaluating deployed models from the score log."""

from pyspark.sql import DataFrame, SparkSession

from echosift.operators import curves, isotonic, metrics, verdicts
from echosift.operators.signatures import with_sea_state
from echosift.plans import sql
from echosift.sources.tables import read_detections, read_table

_MODEL = ("model_name",)
_MODEL_AND_DAY = ("model_name", "scored_on")


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.with_score_day(read_table(spark, data_dir, "score_log"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix for target versus clutter."""
    return metrics.confusion_matrix(_read_score_log(spark, data_dir), _MODEL)


CONFUSION_MATRIX_SQL = f"SELECT model_name, {sql.CONFUSION_CELLS} FROM {sql.EVALUABLE_SCORES} GROUP BY model_name"


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, precision, recall and F1, with target as the positive class."""
    return metrics.binary_metrics(_read_score_log(spark, data_dir), _MODEL).drop(
        *metrics.CONFUSION_COLUMNS
    )


BINARY_METRICS_SQL = f"""
    SELECT model_name, tn + fp + fn + tp AS row_count, {sql.THRESHOLD_METRICS} FROM ({CONFUSION_MATRIX_SQL})"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall, F1 and support per class, with macro and weighted averages."""
    return metrics.classification_report(confusion_matrix(spark, data_dir), _MODEL)


CLASSIFICATION_REPORT_SQL = f"""
    WITH counts AS (
        SELECT model_name, unnest(['clutter', 'target']) AS entry, unnest([tn, tp]) AS hits,
            unnest([tn + fn, tp + fp]) AS calls, unnest([tn + fp, tp + fn]) AS support,
            (tn + tp) / (tn + fp + fn + tp) AS accuracy
        FROM ({CONFUSION_MATRIX_SQL})),
    classes AS (
        SELECT model_name, entry,
            coalesce(hits / nullif(calls, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
            coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, support, accuracy
        FROM counts)
    SELECT model_name, entry, p AS "precision", r AS recall, f AS f1, support, accuracy FROM classes
    UNION ALL
    SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT, accuracy
    FROM classes GROUP BY model_name, accuracy
    UNION ALL
    SELECT model_name, 'weighted avg', {sql.format_each("sum({0} * support) / sum(support)", "prf")},
        sum(support)::BIGINT, accuracy
    FROM classes GROUP BY model_name, accuracy"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return curves.roc_auc(_read_score_log(spark, data_dir), _MODEL)


ROC_AUC_SQL = f"""
    SELECT model_name,
        count(*) FILTER (label = 'target') AS target_rows, count(*) FILTER (label = 'clutter') AS clutter_rows,
        (sum(mid_rank) FILTER (label = 'target') - target_rows * (target_rows + 1) / 2)
            / nullif(target_rows * clutter_rows, 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY model_name ORDER BY p)
            + (count(*) OVER (PARTITION BY model_name, p) - 1) / 2 AS mid_rank
        FROM {sql.EVALUABLE_SCORES})
    GROUP BY model_name"""


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's daily ROC AUC to within 0.005."""
    return curves.roc_auc_approx(_read_score_log(spark, data_dir), _MODEL_AND_DAY)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's false and true positive rates at every score threshold."""
    return curves.roc_curve(_read_score_log(spark, data_dir), _MODEL)


_THRESHOLDS = f"""(
    SELECT DISTINCT model_name, dense_rank() OVER from_top AS point_index, p AS threshold,
        count(*) FILTER (label = 'clutter') OVER from_top AS fp, count(*) FILTER (label = 'target') OVER from_top AS tp,
        count(*) FILTER (label = 'clutter') OVER whole AS clutter,
        count(*) FILTER (label = 'target') OVER whole AS targets
    FROM {sql.EVALUABLE_SCORES}
    WINDOW whole AS (PARTITION BY model_name), from_top AS (PARTITION BY model_name ORDER BY p DESC))"""
ROC_CURVE_SQL = f"""
    SELECT model_name, point_index, threshold, fp / nullif(clutter, 0) AS fpr, tp / nullif(targets, 0) AS tpr
    FROM {_THRESHOLDS}
    UNION ALL SELECT DISTINCT model_name, 0, NULL, 0, 0 FROM {sql.EVALUABLE_SCORES}"""


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall for the target class at every score threshold."""
    return curves.precision_recall_curve(_read_score_log(spark, data_dir), _MODEL)


PRECISION_RECALL_CURVE_SQL = f"""
    SELECT model_name, point_index, threshold,
        tp / (tp + fp) AS "precision", coalesce(tp / nullif(targets, 0), 1) AS recall
    FROM {_THRESHOLDS}
    UNION ALL SELECT DISTINCT model_name, 0, NULL, 1, 0 FROM {sql.EVALUABLE_SCORES}"""


def operating_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's lowest thresholds with a false alarm rate of at most 1, 10 and 100 per thousand."""
    return curves.operating_thresholds(_read_score_log(spark, data_dir), _MODEL)


OPERATING_THRESHOLDS_SQL = f"""
    SELECT model_name, limit_per_thousand, min(threshold) FILTER (allowed) AS threshold,
        coalesce(arg_min(fp / clutter, threshold) FILTER (allowed), 0) AS false_alarm_rate,
        coalesce(arg_min(tp / targets, threshold) FILTER (allowed), 0) AS detection_rate
    FROM (
        SELECT *, 1000 * fp <= limit_per_thousand * clutter AS allowed
        FROM (SELECT *, unnest([1, 10, 100]) AS limit_per_thousand FROM {_THRESHOLDS})
        WHERE clutter > 0 AND targets > 0)
    GROUP BY model_name, limit_per_thousand"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all models on five metrics and flag the most accurate one."""
    return curves.model_comparison(_read_score_log(spark, data_dir), "model_name")


MODEL_COMPARISON_SQL = f"""
    SELECT model_name, unnest(['accuracy', 'precision', 'recall', 'f1', 'roc_auc']) AS metric,
        unnest([accuracy, "precision", recall, f1, roc_auc]) AS metric_value, row_count, is_best
    FROM (
        SELECT *, row_number() OVER (ORDER BY accuracy DESC, model_name) = 1 AS is_best
        FROM ({BINARY_METRICS_SQL}) JOIN ({ROC_AUC_SQL}) USING (model_name))"""


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest predictions of the boosted and forest models for each detection."""
    return verdicts.model_agreement(_read_score_log(spark, data_dir))


_LATEST_SCORES = f"""(
    SELECT * FROM {sql.VALID_SCORES}
    QUALIFY row_number() OVER (PARTITION BY detection_id, model_name ORDER BY scored_at DESC, score_id DESC) = 1)"""
_LATEST_CALL = """
    max(if(p > 0.5, 'target', 'clutter')) FILTER (model_name = '{0}_v1') AS {0}_prediction,
    max(greatest(p, 1 - p)) FILTER (model_name = '{0}_v1') AS {0}_confidence"""
MODEL_AGREEMENT_SQL = f"""
    SELECT detection_id, {sql.format_each(_LATEST_CALL, ["boosted", "forest"])},
        boosted_prediction = forest_prediction AS models_agree
    FROM {_LATEST_SCORES} WHERE model_name IN ('boosted_v1', 'forest_v1') GROUP BY detection_id"""


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count target and clutter predictions per model and day."""
    return metrics.prediction_summary(_read_score_log(spark, data_dir), _MODEL_AND_DAY)


PREDICTION_SUMMARY_SQL = """
    SELECT model_name, scored_at::DATE AS scored_on, count(*) AS total_rows,
        count(*) FILTER (target_probability > 0.5 AND target_probability <= 1) AS predicted_targets,
        count(*) FILTER (target_probability BETWEEN 0 AND 0.5) AS predicted_clutter,
        total_rows - predicted_targets - predicted_clutter AS invalid_rows
    FROM score_log GROUP BY model_name, scored_on"""


def metrics_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's detection and false alarm rates by sea state and range bin."""
    detections_df = with_sea_state(
        read_detections(spark, data_dir), read_table(spark, data_dir, "capture_runs")
    )
    return verdicts.metrics_by_condition(
        _read_score_log(spark, data_dir), detections_df
    )


METRICS_BY_CONDITION_SQL = f"""
    SELECT model_name, sea_state, {sql.RANGE_BIN} AS range_bin, {sql.CONFUSION_CELLS},
        tp / nullif(tp + fn, 0) AS detection_rate, fp / nullif(fp + tn, 0) AS false_alarm_rate
    FROM {sql.EVALUABLE_SCORES}
        LEFT JOIN (SELECT detection_id, run_id, range_m FROM {sql.DETECTIONS}) USING (detection_id)
        LEFT JOIN {sql.SEA_STATES} USING (run_id)
    GROUP BY model_name, sea_state, range_bin"""


def track_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each track per model by majority vote over the predictions for its detections."""
    return verdicts.track_verdicts(
        _read_score_log(spark, data_dir), read_table(spark, data_dir, "detections")
    )


TRACK_VERDICTS_SQL = f"""
    SELECT track_id, model_name, count(*) AS scored_rows, count(*) FILTER (p > 0.5) AS target_votes,
        avg(p) AS mean_probability, if(2 * target_votes > scored_rows, 'target', 'clutter') AS verdict
    FROM {_LATEST_SCORES} JOIN detections USING (detection_id)
    WHERE track_id IS NOT NULL GROUP BY track_id, model_name"""


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's scores to observed target rates using isotonic regression."""
    return isotonic.calibrate_scores(read_table(spark, data_dir, "score_log"))
