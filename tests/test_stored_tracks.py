"""Tests for track features computed from stored profiles and from detections bucketed by track."""

import re

import pytest
from pyspark.sql.functions import count_distinct, lit, spark_partition_id

from echosift.jobs.profile_store import ProfileStore
from echosift.ml.features import build_feature_matrix
from echosift.operators.cleaning import normalize_returns
from echosift.operators.tracks import (
    PROFILE_COLUMNS,
    track_moments,
    track_profile,
    with_track_history,
)
from echosift.plans import features, streams
from echosift.schema import MEASUREMENTS
from echosift.sources.tables import read_feed, read_table
from echosift.sources.track_table import read_by_track, write_by_track
from echosift.streaming.history import TrackHistoryJob
from tests import station
from tests.compare import assert_same, physical_plan, run_sql
from tests.test_streaming import delete_last_commit

ENRICHED_COLUMNS = ["detection_id", "track_id", *PROFILE_COLUMNS]


@pytest.fixture(scope="module")
def archive(spark, awkward_dir):
    return read_table(spark, awkward_dir, "detections")


def shuffle_keys(plan: str) -> list[str]:
    return [
        re.sub(r"#\d+L?|, \d+$", "", keys)
        for keys in re.findall(r"Exchange \w+partitioning\((.*?)\)", plan)
    ]


def test_track_history_is_unaffected_by_batching_restarts_and_replays(
    spark, awkward_dir, tmp_path, monkeypatch
):
    detections = station.awkward_tables()["detections"].sort_by("detection_id")
    output_dir = tmp_path / "output"

    def run_job():
        return TrackHistoryJob(
            read_feed(spark, tmp_path, "detections"), str(output_dir)
        ).catch_up()

    station.append_file(detections[:700], tmp_path, "detections")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr(ProfileStore, "apply", lambda *_: 1 / 0)
        run_job()
    run_job()
    delete_last_commit(output_dir)
    run_job()
    for processed_file in (tmp_path / "detections.parquet").iterdir():
        processed_file.write_text(
            "Spoiled for the test: earlier detections must not be read again."
        )
    station.append_file(detections[700:], tmp_path, "detections")

    assert_same(
        run_job().select(*ENRICHED_COLUMNS),
        run_sql(awkward_dir, streams.STREAM_TRACK_HISTORY_SQL),
    )
    profiles_df = (
        ProfileStore(spark, str(output_dir / "profiles"))
        .profiles()
        .drop("first_ts", "last_ts")
    )
    assert_same(profiles_df, run_sql(awkward_dir, features.TRACK_PROFILE_SQL))


def test_long_track_with_large_values_spans_partitions_and_preserves_precision(spark):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    exprs = (f"1e9 + id % 2 AS {name}" for name in MEASUREMENTS)
    df = no_coalesce_session.range(20_000).selectExpr(
        "id AS detection_id", "'a' AS track_id", *exprs, "'' AS ts_iso"
    )
    prior_df, new_df = (
        normalize_returns(df).where(cond)
        for cond in ("detection_id < 100", "detection_id >= 100")
    )

    history = (
        with_track_history(new_df, track_moments(prior_df))
        .withColumn("task", spark_partition_id())
        .toPandas()
    )

    length = history.detection_id + 1
    ones = (history.detection_id + 1) // 2
    assert (
        history.track_length == length
    ).all() and history.task.value_counts().max() < len(history) / 2
    assert (
        history.track_range_m_std
        - (ones * (length - ones) / length / (length - 1)) ** 0.5
    ).abs().max() < 1e-6


def test_enrich_left_joins_stored_profiles(spark, archive, awkward_dir, tmp_path):
    store = ProfileStore(spark, str(tmp_path))
    store.apply(0, archive)

    unmatched_row = store.enrich(
        archive.limit(1).withColumn("track_id", lit("never seen"))
    ).first()

    assert_same(
        store.enrich(archive).select(*ENRICHED_COLUMNS),
        run_sql(awkward_dir, features.TRACK_ENRICH_SQL),
    )
    assert {unmatched_row[name] for name in PROFILE_COLUMNS} == {None}


def test_bucketed_table_shuffles_only_long_tracks_and_spreads_them_across_all_buckets(
    spark, typical_dir, tmp_path
):
    path = str(tmp_path / "by track's")
    write_by_track(read_table(spark, typical_dir, "detections").limit(5), path)
    write_by_track(read_table(spark, typical_dir, "detections"), path, buckets=6)

    bucketed_df = read_by_track(spark.newSession(), path)

    for result_df in (track_profile(bucketed_df), build_feature_matrix(bucketed_df)[0]):
        plan = physical_plan(result_df)
        assert "Bucketed: true" in plan and shuffle_keys(plan) == ["track_id"]
        assert (
            "partial_mean"
            in plan.partition("Exchange hashpartitioning")[2].splitlines()[1]
        )
    files_per_track = dict(
        bucketed_df.groupBy("track_id")
        .agg(count_distinct("_metadata.file_name"))
        .collect()
    )
    assert (
        files_per_track["TARGET_000000"] == 6
        and sum(count > 1 for count in files_per_track.values()) < 20
    )
    assert not spark.catalog.listTables()
