"""Classify radar detections as vessels or sea clutter."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from echosift.jobs import publishing, training
from echosift.jobs.batch_scoring import score_uploads
from echosift.jobs.evaluation import run_evaluation
from echosift.jobs.full_run import RUN_PRESETS, preset_config, run_in_full
from echosift.jobs.importing import import_uploads
from echosift.jobs.profile import run_profile
from echosift.jobs.profile_store import ProfileStore
from echosift.jobs.study import run_study
from echosift.ml.classifier import DetectionClassifier
from echosift.ml.features import TRACK_CONTEXTS
from echosift.ml.trees import MODEL_NAMES
from echosift.ml.tuning import PRESETS
from echosift.operators.metrics import prediction_summary
from echosift.operators.splits import TRAIN_VAL_TEST_RATIOS
from echosift.plans import catalog
from echosift.runs import as_single_run
from echosift.schema import DEFAULT_SEED, MEASUREMENTS
from echosift.session import get_session
from echosift.sources.csv_audit import POLICIES, audit_csv, validate_dataset
from echosift.sources.datasets import CODECS, DEFAULT_CODEC, read_dataset, write_dataset
from echosift.sources.files import replacing
from echosift.sources.tables import read_feed, read_table
from echosift.sources.track_table import write_by_track
from echosift.sources.uploads import read_upload_files
from echosift.streaming import history, returns, scores
from echosift.streaming.growth import run_with_state_metrics
from echosift.streaming.reckoning import DeadReckoningJob
from echosift.streaming.runner import StreamJob

Arguments = argparse.Namespace

SHOWN_ROWS = 40

# Streaming jobs whose only input is a source table: job name -> (job factory, source table).
_PLAIN_STREAMS = {
    "validate": (returns.validation, "live_returns"),
    "track-profiles": (returns.track_profiles, "live_returns"),
    "hourly-activity": (returns.hourly_activity, "live_returns"),
    "track-segments": (returns.TrackSegmentsJob, "live_returns"),
    "track-history": (history.TrackHistoryJob, "detections"),
    "model-metrics": (scores.model_metrics, "score_log"),
    "model-agreement": (scores.model_agreement, "score_log"),
}

_PATHS = {
    "data_dir": "the folder that holds the station's tables",
    "dataset": "detections, as CSV if the path ends in .csv and otherwise as Parquet",
    "cases": "the Parquet table of scenario cases",
    "models": "a folder of saved models",
    "profiles": "a folder of stored track profiles",
    "files": "a CSV file, or a folder of them",
    "output": "where to write",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show its result."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("echosift").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session()
    try:
        if "on_spoiled" in arguments:
            validate_dataset(
                spark, arguments.dataset, arguments.multi_line, arguments.on_spoiled
            )
        result = arguments.run(spark, arguments)
    except (ValueError, FileExistsError) as exc:
        raise SystemExit(f"echosift: {exc}") from exc
    if result is not None:
        result.show(SHOWN_ROWS, truncate=40)


def _run_query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a predefined query."""
    result = catalog.queries()[arguments.name].run(spark, arguments.data_dir)
    return _write_and_reload(result, arguments.output) if arguments.output else result


def _train(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Create train/validation/test splits, tune and evaluate both models, and save models and reports."""
    config = training.TrainingConfig(
        ratios=_get_split_ratios(arguments),
        seed=arguments.seed,
        grids=[
            grid.stopping_early(arguments.early_stopping)
            for grid in PRESETS[arguments.preset]
        ],
        track_context=arguments.track_context,
        split_by_track=arguments.split_by_track,
        save_splits=arguments.save_splits,
        cross_validation_folds=arguments.cross_validate,
        parallel_fits=arguments.parallel_fits,
    )
    return training.run_training(
        spark, arguments.dataset, arguments.output, config, arguments.multi_line
    )


def _run_full_pipeline(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write all datasets and splits, then tune, evaluate and report. Rerun to resume after an interruption."""
    preset = preset_config(arguments.preset, arguments.small_grids)
    config = replace(preset, ratios=_get_split_ratios(arguments), seed=arguments.seed)
    return run_in_full(
        *_load_detections_and_runs(spark, arguments),
        arguments.output,
        config,
        arguments.compression,
    )


def _train_minimal(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Train and evaluate a single random forest without tuning."""
    return training.run_minimal(
        spark,
        arguments.dataset,
        arguments.output,
        arguments.save_model,
        multi_line=arguments.multi_line,
    )


def _run_acceptance(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Train and save both models for single-detection scoring, and run the acceptance scenarios."""
    cases = spark.read.parquet(arguments.cases)
    return training.run_acceptance(
        _load_dataset(spark, arguments), cases, arguments.output
    )


def _run_study(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Profile a dataset, tune and compare both models, and save all artifacts with a combined report."""
    detections = _load_dataset(spark, arguments)
    cases = spark.read.parquet(arguments.cases)
    return run_study(
        detections, cases, arguments.output, PRESETS[arguments.preset], arguments.seed
    )


def _profile(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Profile a dataset without training a model."""
    return run_profile(
        spark, arguments.dataset, arguments.output, arguments.seed, arguments.multi_line
    )


def _evaluate(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Evaluate saved models on a labelled dataset and write a report."""
    return run_evaluation(
        spark,
        arguments.models,
        arguments.dataset,
        arguments.output,
        arguments.multi_line,
    )


def _score(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Score a dataset of any size with a saved model."""
    classifier = DetectionClassifier.load(spark, arguments.models)
    scored_df = classifier.score(_load_dataset(spark, arguments), arguments.model)
    return prediction_summary(_write_and_reload(scored_df, arguments.output), [])


def _score_files(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Score uploaded CSV files with varying headers and write a per-file summary."""
    uploads = read_upload_files(spark, arguments.files, arguments.multi_line)
    scored_df = score_uploads(
        uploads, arguments.models, arguments.output, arguments.model, arguments.separate
    )
    return prediction_summary(scored_df, [])


def _score_one(spark: SparkSession, arguments: Arguments) -> None:
    """Show each saved model's prediction for one detection, whether they agree, and which class its values suggest."""
    print(
        json.dumps(
            DetectionClassifier.load(spark, arguments.models).assess_one(
                vars(arguments)
            ),
            indent=2,
        )
    )


def _import_csv(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Import CSV files of any size into one dataset, quarantining malformed records with a rejection reason."""
    uploads = read_upload_files(spark, arguments.files, multi_line=True)
    return import_uploads(uploads, arguments.output, arguments.compression)


def _audit_csv(spark: SparkSession, arguments: Arguments) -> None:
    """Count malformed records by error type in CSV files that share a header."""
    print(audit_csv(spark, arguments.files, arguments.multi_line))


def _export(spark: SparkSession, arguments: Arguments) -> None:
    """Export a dataset as CSV or Parquet."""
    write_dataset(
        _load_dataset(spark, arguments), arguments.output, arguments.compression
    )


def _publish(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write the labelled detections sorted by time, with a manifest."""
    detections, runs = _load_detections_and_runs(spark, arguments)
    return publishing.publish_dataset(
        detections, runs, arguments.output, arguments.compression
    )


def _publish_sea_states(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write one dataset and one manifest per sea state."""
    detections, runs = _load_detections_and_runs(spark, arguments)
    return publishing.publish_sea_states(
        detections, runs, arguments.output, arguments.only
    )


def _publish_splits(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Write train, validation and test datasets, with a manifest."""
    detections = _load_dataset(spark, arguments)
    return publishing.publish_splits(
        detections, arguments.output, _get_split_ratios(arguments), arguments.seed
    )


def _publish_by_track(spark: SparkSession, arguments: Arguments) -> None:
    """Write detections bucketed by track, so track features can be computed without a shuffle."""
    write_by_track(_load_dataset(spark, arguments), arguments.output, arguments.buckets)


def _enrich(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Enrich each radar return in a dataset with its stored track profile."""
    return _write_and_reload(
        ProfileStore(spark, arguments.profiles).enrich(_load_dataset(spark, arguments)),
        arguments.output,
    )


def _update_profiles(spark: SparkSession, arguments: Arguments) -> None:
    """Merge a load of detections into the stored track profiles."""
    is_new = ProfileStore(spark, arguments.output).apply(
        arguments.load, _load_dataset(spark, arguments)
    )
    print(
        f"Load {arguments.load} {'is now' if is_new else 'was already'} in {arguments.output}."
    )


def _run_stream(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a streaming job, resuming from its last checkpoint, and report state growth."""
    return run_with_state_metrics(_build_stream_job(spark, arguments), arguments.every)


def _build_stream_job(spark: SparkSession, arguments: Arguments) -> StreamJob:
    def read_stream(table: str) -> DataFrame:
        return read_feed(spark, arguments.data_dir, table, arguments.files_per_batch)

    if arguments.job == "score":
        if not arguments.models:
            raise ValueError("The score job needs --models.")
        return returns.build_scoring_job(
            read_stream("live_returns"), arguments.models, arguments.output
        )
    if arguments.job == "enrich":
        if not arguments.profiles:
            raise ValueError("The enrich job needs --profiles.")
        return history.build_enrichment_job(
            read_stream("detections"), arguments.profiles, arguments.output
        )
    if arguments.job == "positions":
        track_starts = read_table(spark, arguments.data_dir, "track_starts")
        return DeadReckoningJob(
            read_stream("motion_reports"), track_starts, arguments.output
        )
    job_factory, table = _PLAIN_STREAMS[arguments.job]
    return job_factory(read_stream(table), arguments.output)


def _load_dataset(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return read_dataset(spark, arguments.dataset, arguments.multi_line)


def _load_detections_and_runs(
    spark: SparkSession, arguments: Arguments
) -> tuple[DataFrame, DataFrame]:
    detections = _load_dataset(spark, arguments)
    if arguments.runs:
        return detections, spark.read.parquet(arguments.runs)
    return as_single_run(detections, sea_state=arguments.sea_state)


def _get_split_ratios(arguments: Arguments) -> dict[str, float]:
    return dict(zip(TRAIN_VAL_TEST_RATIOS, arguments.ratios, strict=True))


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    with replacing(rows.sparkSession, path) as staging_dir:
        rows.write.parquet(staging_dir)
    return rows.sparkSession.read.parquet(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="echosift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATHS[path_arg])
        if {"dataset", "files"} & set(path_args) and handler is not _import_csv:
            subparser.add_argument(
                "--multi-line",
                action="store_true",
                help="quoted CSV fields may hold line breaks",
            )
        if "dataset" in path_args:
            policy_help = "what to do about spoiled CSV records; ignore saves the scan that counts them"
            subparser.add_argument(
                "--on-spoiled", choices=POLICIES, default="warn", help=policy_help
            )
        return subparser

    query = add_command("query", _run_query, "data_dir")
    query.add_argument(
        "name", choices=catalog.queries(), metavar="name", help="one of %(choices)s"
    )
    query.add_argument("--output", help="also store the result there as Parquet")

    train = add_command("train", _train, "dataset", "output")
    train.add_argument(
        "--track-context",
        choices=TRACK_CONTEXTS,
        default="track",
        help="source of track features",
    )
    train.add_argument(
        "--split-by-track", action="store_true", help="keep each track within one split"
    )
    train.add_argument(
        "--save-splits", action="store_true", help="also store the three splits"
    )
    train.add_argument(
        "--cross-validate",
        type=int,
        nargs="?",
        const=5,
        metavar="FOLDS",
        help="also cross-validate",
    )
    train.add_argument(
        "--parallel-fits",
        type=int,
        metavar="N",
        help="fit at most so many models at a time",
    )
    early_stopping_help = (
        "stop boosting once it no longer helps on this share of the training rows"
    )
    train.add_argument(
        "--early-stopping",
        type=float,
        default=0.0,
        metavar="SHARE",
        help=early_stopping_help,
    )
    full_run = add_command("full-run", _run_full_pipeline, "dataset", "output")
    preset_help = "quick does not cross-validate; low-memory also takes the small grids and fits one model at a time"
    full_run.add_argument(
        "--preset", choices=RUN_PRESETS, default="full", help=preset_help
    )
    full_run.add_argument(
        "--small-grids",
        action="store_true",
        help="search the small grids whatever the preset",
    )
    add_command("train-minimal", _train_minimal, "dataset", "output").add_argument(
        "--save-model", action="store_true"
    )
    add_command("accept", _run_acceptance, "dataset", "cases", "output")
    study = add_command("study", _run_study, "dataset", "cases", "output")
    profile = add_command("profile", _profile, "dataset", "output")
    add_command("evaluate", _evaluate, "models", "dataset", "output")

    score = add_command("score", _score, "models", "dataset", "output")
    score_files = add_command("score-files", _score_files, "models", "files", "output")
    score_files.add_argument(
        "--separate", action="store_true", help="write a result file for each upload"
    )
    score_one = add_command("score-one", _score_one, "models")
    for measurement in MEASUREMENTS:
        score_one.add_argument(
            f"--{measurement.replace('_', '-')}", type=float, required=True
        )
    score_one.add_argument("--track-id")
    score_one.add_argument(
        "--ts-iso", help="the event time, such as 2026-03-02T12:00:00Z; by default now"
    )

    import_csv = add_command("import-csv", _import_csv, "files", "output")
    add_command("audit-csv", _audit_csv, "files")
    export = add_command("export", _export, "dataset", "output")
    publish = add_command("publish", _publish, "dataset", "output")
    sea_states = add_command(
        "publish-sea-states", _publish_sea_states, "dataset", "output"
    )
    sea_states.add_argument(
        "--only", type=int, nargs="+", metavar="SEA_STATE", help="rewrite just these"
    )
    splits = add_command("publish-splits", _publish_splits, "dataset", "output")
    by_track = add_command("publish-by-track", _publish_by_track, "dataset", "output")
    by_track.add_argument(
        "--buckets", type=int, help="by default the number of shuffle partitions"
    )
    add_command("enrich", _enrich, "profiles", "dataset", "output")
    update_profiles = add_command(
        "update-profiles", _update_profiles, "dataset", "output"
    )
    update_profiles.add_argument(
        "--load", type=int, required=True, help="the load's number, counted from 0"
    )

    stream = add_command("stream", _run_stream, "data_dir")
    stream.add_argument(
        "job", choices=["score", "enrich", "positions", *_PLAIN_STREAMS]
    )
    stream.add_argument("output", help=_PATHS["output"])
    stream.add_argument("--models", help=_PATHS["models"])
    stream.add_argument("--profiles", help=_PATHS["profiles"])
    stream.add_argument(
        "--every", help="keep running, with a batch every so often, such as '5 seconds'"
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="work through a backlog in batches of so many files",
    )

    for tuning_parser in (train, study):
        tuning_parser.add_argument(
            "--preset", choices=PRESETS, default="small", help="which grids to search"
        )
    for seed_parser in (train, full_run, study, profile, splits):
        seed_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    for split_parser in (train, full_run, splits):
        split_parser.add_argument(
            "--ratios",
            type=float,
            nargs=3,
            default=TRAIN_VAL_TEST_RATIOS.values(),
            help="train, validation, test",
        )
    for scoring_parser in (score, score_files):
        scoring_parser.add_argument(
            "--model", choices=MODEL_NAMES, help="by default the first that was saved"
        )
    for runs_parser in (full_run, publish, sea_states):
        runs_group = runs_parser.add_mutually_exclusive_group(required=True)
        runs_group.add_argument("--runs", help="the Parquet table of capture runs")
        runs_group.add_argument(
            "--sea-state",
            type=int,
            help="take the dataset as a single run in this sea state",
        )
    for compression_parser in (full_run, import_csv, export, publish):
        compression_parser.add_argument(
            "--compression", choices=CODECS, default=DEFAULT_CODEC
        )
    return parser
