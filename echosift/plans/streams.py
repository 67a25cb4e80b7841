"""Query plans for the streaming jobs. Each reads a table as a stream until all available data is processed."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from echosift.jobs.profile_store import ProfileStore
from echosift.operators.tracks import PROFILE_COLUMNS
from echosift.plans import sql
from echosift.plans.features import TRACK_ENRICH_SQL
from echosift.plans.models import PRIMARY_MODEL, save_single_return_models
from echosift.plans.motion import RECKONED_POSITIONS
from echosift.session import run_concurrently, new_scratch_path
from echosift.sources.tables import read_feed, read_table
from echosift.streaming import history, returns, scores
from echosift.streaming.growth import run_with_state_metrics, read_state_metrics
from echosift.streaming.reckoning import DeadReckoningJob


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the live feed and score each return on arrival with the saved primary model."""
    models = save_single_return_models(spark, data_dir, PRIMARY_MODEL)
    feed = read_feed(spark, data_dir, "live_returns")
    return run_with_state_metrics(
        returns.build_scoring_job(feed, models, new_scratch_path(spark, "scores"))
    )


def stream_state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the state size per message of each live feed job. Scoring keeps the same state as ``validate``."""
    job_factories = {
        "validate": returns.validation,
        "track-profiles": returns.track_profiles,
        "hourly-activity": returns.hourly_activity,
    }

    def measure_state(name: str) -> DataFrame:
        job = job_factories[name](
            read_feed(spark, data_dir, "live_returns"), new_scratch_path(spark, name)
        )
        run_with_state_metrics(job)
        return read_state_metrics(job).select(lit(name).alias("job"), "*")

    return reduce(
        DataFrame.union, run_concurrently(spark, measure_state, job_factories)
    )


def stream_track_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's track profiles, and join them to its detections as those arrive in a stream."""
    profiles_path = new_scratch_path(spark, "track-profiles")
    ProfileStore(spark, profiles_path).apply(
        0, read_table(spark, data_dir, "detections")
    )
    job = history.build_enrichment_job(
        read_feed(spark, data_dir, "detections"),
        profiles_path,
        new_scratch_path(spark, "enriched"),
    )
    return job.catch_up().select("detection_id", "track_id", *PROFILE_COLUMNS)


STREAM_TRACK_ENRICH_SQL = TRACK_ENRICH_SQL


def stream_track_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming detection with its track's cumulative profile from an incrementally updated store."""
    enriched_df = history.replay_history(
        read_table(spark, data_dir, "detections"), new_scratch_path(spark, "history")
    )
    return enriched_df.select("detection_id", "track_id", *PROFILE_COLUMNS)


STREAM_TRACK_HISTORY_SQL = f"""
    SELECT * FROM (SELECT detection_id, track_id FROM detections) LEFT JOIN (
        SELECT detection_id, {sql.track_statistics("OVER so_far")} FROM {sql.DETECTIONS} WHERE track_id IS NOT NULL
        WINDOW so_far AS (PARTITION BY track_id ORDER BY detection_id)) USING (detection_id)"""


def stream_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deduplicated live messages into a typed table, flagging invalid measurements and late arrivals."""
    return returns.validation(
        read_feed(spark, data_dir, "live_returns"), new_scratch_path(spark, "landed")
    ).catch_up()


STREAM_VALIDATE_SQL = f"""
    SELECT * EXCLUDE (received_at), len(violations) + len(missing_values) = 0 AND ts IS NOT NULL AS is_valid,
        {sql.seconds_between("ts", "received_at")} > 60 AS is_late
    FROM (SELECT *, {sql.BOUND_FLAGS} FROM {sql.MESSAGES})"""


def stream_track_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each live track's profile as its returns arrive."""
    return returns.track_profiles(
        read_feed(spark, data_dir, "live_returns"), new_scratch_path(spark, "profiles")
    ).catch_up()


STREAM_TRACK_PROFILE_SQL = f"""
    SELECT track_id, {sql.TRACK_STATISTICS} FROM {sql.MESSAGES} WHERE track_id IS NOT NULL GROUP BY track_id"""


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live returns and tracks per event-time hour and range bin."""
    return returns.hourly_activity(
        read_feed(spark, data_dir, "live_returns"), new_scratch_path(spark, "activity")
    ).catch_up()


STREAM_HOURLY_ACTIVITY_SQL = f"""
    SELECT date_trunc('hour', ts) AS hour_start, {sql.RANGE_BIN} AS range_bin, count(*) AS row_count,
        count(DISTINCT track_id) AS track_count, avg(snr_db) AS mean_snr_db, max(rcs_dbsm) AS max_rcs_dbsm
    FROM {sql.MESSAGES} WHERE ts IS NOT NULL GROUP BY hour_start, range_bin"""


def stream_track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each live track into segments at time gaps, merging segments when a late return fills a gap."""
    return returns.TrackSegmentsJob(
        read_feed(spark, data_dir, "live_returns"), new_scratch_path(spark, "segments")
    ).catch_up()


STREAM_TRACK_SEGMENTS_SQL = f"""
    SELECT track_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS row_count, max(rcs_dbsm) AS max_rcs_dbsm
    FROM {sql.segments(sql.MESSAGES)} GROUP BY track_id, segment"""


def stream_dead_reckon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each vessel's latest position within coverage from motion reports, which may arrive out of order."""
    feed = read_feed(spark, data_dir, "motion_reports")
    track_starts = read_table(spark, data_dir, "track_starts")
    return DeadReckoningJob(
        feed, track_starts, new_scratch_path(spark, "positions")
    ).catch_up()


STREAM_DEAD_RECKON_SQL = f"""
    SELECT track_id, count(*) AS report_count, NOT bool_and(covered) AS left_coverage,
        count(*) FILTER (covered) AS covered_steps, max(reported_at) FILTER (covered) AS last_reported_at,
        arg_max(x_m, step) FILTER (covered) AS x_m, arg_max(y_m, step) FILTER (covered) AS y_m
    FROM {RECKONED_POSITIONS} GROUP BY track_id"""


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's daily confusion matrix and metrics as labelled scores arrive."""
    return scores.model_metrics(
        read_feed(spark, data_dir, "score_log"), new_scratch_path(spark, "metrics")
    ).catch_up()


STREAM_MODEL_METRICS_SQL = f"""
    SELECT *, {sql.THRESHOLD_METRICS}
    FROM (
        SELECT model_name, scored_at::DATE AS scored_on, {sql.CONFUSION_CELLS}
        FROM {sql.EVALUABLE_SCORES} GROUP BY model_name, scored_on)"""


def stream_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two main models' score streams on detection ID and flag disagreements."""
    return scores.model_agreement(
        read_feed(spark, data_dir, "score_log"), new_scratch_path(spark, "agreement")
    ).catch_up()


STREAM_MODEL_AGREEMENT_SQL = f"""
    SELECT boosted.score_id AS boosted_score_id, forest.score_id AS forest_score_id, detection_id,
        if(boosted.p > 0.5, 'target', 'clutter') AS boosted_prediction,
        if(forest.p > 0.5, 'target', 'clutter') AS forest_prediction,
        boosted_prediction = forest_prediction AS models_agree
    FROM {sql.VALID_SCORES} AS boosted JOIN {sql.VALID_SCORES} AS forest USING (detection_id)
    WHERE boosted.model_name = 'boosted_v1' AND forest.model_name = 'forest_v1'
        AND abs({sql.seconds_between("boosted.scored_at", "forest.scored_at")}) <= 60"""
