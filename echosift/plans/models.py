"""Query plans for training, tuning and scoring with boosted trees and random forests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from echosift.functions.labels import prediction
from echosift.jobs import training
from echosift.jobs.batch_scoring import score_uploads
from echosift.jobs.evaluation import run_evaluation
from echosift.jobs.full_run import preset_config, run_in_full
from echosift.jobs.study import run_study
from echosift.ml import experiments, tuning, vessel_types
from echosift.ml.classifier import SCORE_COLUMNS, DetectionClassifier
from echosift.ml.features import build_training_matrix
from echosift.ml.holdout import Holdout
from echosift.ml.trees import (
    COMPACT_MODELS,
    STANDARD_MODELS,
    BoostedTrees,
    RandomForest,
    Settings,
)
from echosift.operators.signatures import with_sea_state
from echosift.operators.splits import in_split, time_split
from echosift.schema import MEASUREMENTS
from echosift.session import materialize, materialize_as_table, new_scratch_path
from echosift.sources.datasets import write_dataset
from echosift.sources.tables import (
    read_detections,
    labelled_detections,
    read_live_messages,
    read_table,
    table_path,
)
from echosift.sources.uploads import uploads_from_table

PRIMARY_MODEL = COMPACT_MODELS[0]


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees with fixed hyperparameters on 80% of labelled detections and score both splits."""
    return _fit_and_score(spark, data_dir, BoostedTrees())


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest with fixed hyperparameters on 80% of labelled detections and score both splits."""
    return _fit_and_score(spark, data_dir, RandomForest())


def grid_search_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune boosted trees by cross-validated F1 over the small grid, then refit and test the best model."""
    report_df = experiments.search_report(
        Holdout.of(read_detections(spark, data_dir)), tuning.SMALL_BOOSTED_GRID
    )
    return report_df.select("max_depth", "rounds", "mean_f1", "is_best", "test_f1")


def grid_search_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a random forest by cross-validated F1 over the small grid, then refit and test the best model."""
    report_df = experiments.search_report(
        Holdout.of(read_detections(spark, data_dir)), tuning.SMALL_FOREST_GRID
    )
    return report_df.select(
        "max_depth", "min_leaf_rows", "trees", "mean_f1", "is_best", "test_f1"
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation on all labelled detections and return both models' F1 and its spread."""
    matrix_df, feature_stage = build_training_matrix(read_detections(spark, data_dir))
    return tuning.cross_validate(matrix_df, feature_stage.names)


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fitted model's top 15 features by importance."""
    return (
        Holdout.of(read_detections(spark, data_dir))
        .fit(*STANDARD_MODELS)
        .top_features()
    )


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test log loss after each boosting round, to help choose the number of trees."""
    return experiments.boosting_loss_curve(Holdout.of(read_detections(spark, data_dir)))


def boosting_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and test boosted trees with early stopping, using 10% of the training rows for validation."""
    return experiments.early_stopping_outcome(
        Holdout.of(read_detections(spark, data_dir))
    )


def track_context_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test metrics for whole-track, single-return and no track features, and a track model on single returns."""
    return experiments.track_context_comparison(read_detections(spark, data_dir))


def split_leakage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test metrics for row-level and track-level splits to measure leakage from vessels seen in training."""
    return experiments.split_leakage_comparison(read_detections(spark, data_dir))


def sea_state_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train separate models for calm, moderate and rough seas and evaluate each on all three."""
    runs_df = read_table(spark, data_dir, "capture_runs")
    return experiments.sea_state_transfer(
        with_sea_state(read_detections(spark, data_dir), runs_df)
    )


def classify_vessel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type that each registered vessel's track profile suggests, learned from the vessels that declared one."""
    return vessel_types.classify_vessel_type(
        read_table(spark, data_dir, "track_starts"), read_detections(spark, data_dir)
    )


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main training job with the small grids and return each model's test metrics."""
    return training.run_training(
        spark, table_path(data_dir, "detections"), new_scratch_path(spark, "training")
    )


def full_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline with the small grids and return each model's inner holdout, test and five-fold CV metrics."""
    detections_df, runs_df = (
        read_table(spark, data_dir, name) for name in ("detections", "capture_runs")
    )
    return run_in_full(
        detections_df,
        runs_df,
        new_scratch_path(spark, "full-run"),
        preset_config("full", small_grids=True),
    )


def training_model_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main training job and return its saved model analysis: top features and inner holdout curves."""
    output_dir = new_scratch_path(spark, "training")
    training.run_training(spark, table_path(data_dir, "detections"), output_dir)
    return spark.read.parquet(f"{output_dir}/analysis")


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both models on the oldest 80% of labelled detections, then evaluate the saved models on the rest."""
    output_dir = new_scratch_path(spark, "evaluation")
    # Every scan of either split compares timestamps, so parse them once and materialize the result.
    split_df = time_split(materialize_as_table(labelled_detections(spark, data_dir)))
    train_df, test_df = (
        split_df.filter(in_split(name)).drop("split") for name in ("train", "test")
    )
    DetectionClassifier.train(train_df, track_context="track").save(
        f"{output_dir}/models"
    )
    write_dataset(test_df, f"{output_dir}/newer.parquet", "zstd")
    metrics_df = run_evaluation(
        spark, f"{output_dir}/models", f"{output_dir}/newer.parquet", output_dir
    )
    return metrics_df.select(
        "model",
        lit(train_df.count()).cast("bigint").alias("train_rows"),
        *metrics_df.columns[1:],
    )


def train_minimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a single untuned random forest and return its five test metrics."""
    dataset_path = table_path(data_dir, "detections")
    return training.run_minimal(
        spark, dataset_path, new_scratch_path(spark, "minimal"), save_model=True
    )


def train_and_check_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both models and return their predictions for the hand-written acceptance scenarios."""
    scenarios_df = read_table(spark, data_dir, "scenario_cases")
    return training.run_acceptance(
        read_detections(spark, data_dir),
        scenarios_df,
        new_scratch_path(spark, "acceptance"),
    )


def profile_train_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data, tune and compare models, score the scenarios and save the results. Return one row per model."""
    detections_df, scenarios_df = (
        read_table(spark, data_dir, name) for name in ("detections", "scenario_cases")
    )
    return run_study(detections_df, scenarios_df, new_scratch_path(spark, "study"))


def score_batch_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every record in the CSV uploads with the saved primary model and write result files."""
    model_dir = save_single_return_models(spark, data_dir, PRIMARY_MODEL)
    uploads = uploads_from_table(read_table(spark, data_dir, "csv_uploads"))
    return score_uploads(uploads, model_dir, new_scratch_path(spark, "batch-scores"))


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload both models, then score every live message with each."""
    classifier = DetectionClassifier.load(
        spark, save_single_return_models(spark, data_dir, *COMPACT_MODELS)
    )
    scores_df = classifier.score_all(read_live_messages(spark, data_dir))
    return scores_df.select("message_id", "model", *SCORE_COLUMNS, "models_agree")


def assess_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both saved models' predictions per live message, their agreement, and what its measurements are typical of."""
    classifier = DetectionClassifier.load(
        spark, save_single_return_models(spark, data_dir, *COMPACT_MODELS)
    )
    messages_df = read_live_messages(spark, data_dir).select(
        "message_id", "track_id", *MEASUREMENTS, "ts"
    )
    return classifier.assess(messages_df).drop("ts")


def score_live_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each live message in the light of its whole track so far, with a model that learned from whole tracks."""
    classifier = DetectionClassifier.train(
        read_detections(spark, data_dir), [PRIMARY_MODEL], track_context="track"
    )
    scores_df = classifier.score(materialize(read_live_messages(spark, data_dir)))
    return scores_df.select("message_id", "track_id", *SCORE_COLUMNS)


def save_single_return_models(
    spark: SparkSession, data_dir: str, *settings: Settings
) -> str:
    """Fit single-return models on all labelled detections, save them and return the model directory."""
    model_dir = new_scratch_path(spark, "models")
    DetectionClassifier.train(read_detections(spark, data_dir), settings).save(
        model_dir
    )
    return model_dir


def _fit_and_score(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    holdout = Holdout.of(read_detections(spark, data_dir))
    return (
        holdout.scores(holdout.fit(settings))
        .drop("model")
        .withColumn("prediction", prediction())
    )
