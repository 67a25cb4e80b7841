"""Check that results are independent of cluster size and that jobs avoid unnecessary reads and recomputation."""

import re
import subprocess
import sys
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from echosift.jobs.profile_store import ProfileStore
from echosift.ml.holdout import Holdout
from echosift.operators.tracks import with_track_profile
from echosift.session import default_settings
from echosift.sources.keyed_table import KeyedTable
from echosift.sources.tables import read_detections, read_feed, read_table, table_path
from echosift.streaming.reckoning import DeadReckoningJob
from echosift.streaming.returns import TrackSegmentsJob
from tests import station
from tests.compare import assert_same, physical_plan


@pytest.fixture
def lookups(monkeypatch):
    """Record the partitions scanned and the track IDs returned by each ``KeyedTable`` lookup."""
    calls = []
    original_read_matching = KeyedTable.read_matching

    def spy_read_matching(table, keys_df):
        matched_df = original_read_matching(table, keys_df)
        partition_filters, pushdown = (
            physical_plan(matched_df)
            .partition("PartitionFilters")[2]
            .split("PushedFilters")
        )
        assert "_hash" in pushdown
        buckets = re.search(r"bucket#\d+ (?:= |IN \()([\d,]+)", partition_filters)[
            1
        ].split(",")
        track_ids = {row.track_id for row in matched_df.select("track_id").collect()}
        calls.append((buckets, track_ids))
        return matched_df

    monkeypatch.setattr(KeyedTable, "read_matching", spy_read_matching)
    monkeypatch.setattr(
        KeyedTable, "read", lambda table: pytest.fail(f"All of {table.path} was read.")
    )
    return calls


def test_ids_splits_and_probabilities_match_on_two_and_four_cores(large_dir, tmp_path):
    detections = pq.read_table(table_path(large_dir, "detections")).drop_columns(
        "detection_id"
    )
    (tmp_path / "given").mkdir()
    for part in range(8):
        pq.write_table(
            detections.slice(3500 * part, 3500), tmp_path / "given" / f"{part}.parquet"
        )

    command = [sys.executable, "-m", "tests.on_cores"]
    start_process = partial(
        subprocess.Popen, cwd=Path(__file__).parents[1], stdout=subprocess.PIPE
    )
    for process in [
        start_process([*command, cores, tmp_path / "given", tmp_path / cores])
        for cores in "24"
    ]:
        # stdout reaches EOF only after the JVM has also exited.
        process.communicate(timeout=900)
        assert process.returncode == 0

    assert len(list(tmp_path.glob("*-shared"))) == 2 and not list(
        tmp_path.glob("*-shared/scratch-*")
    )
    result2, result4 = (pq.read_table(tmp_path / cores) for cores in "24")
    assert_same(result2, result4)
    assert (
        len(result2["detection_id"].unique())
        == result2.num_rows
        > result2["split"].to_pylist().count("train")
        > 20_000
    )


def test_features_and_split_scan_input_three_times(spark, small_dir):
    detections_df = read_table(spark, small_dir, "detections")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    Holdout.of(detections_df.mapInArrow(count_rows, detections_df.schema)).train.count()

    assert rows_read.value == 3 * detections_df.count()


def test_each_track_statistic_is_computed_once(spark, small_dir):
    enriched_df = with_track_profile(read_detections(spark, small_dir))

    with default_settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        window_functions = re.findall(
            r"(\w+\([^()]*\)) windowspecdefinition", physical_plan(enriched_df)
        )

    assert len(window_functions) == len(set(window_functions)) == 25


def test_incremental_load_reads_only_affected_track_profiles(
    spark, typical_dir, tmp_path, lookups
):
    detections_df = read_table(spark, typical_dir, "detections")
    store = ProfileStore(spark, str(tmp_path))
    incremental_df = spark.createDataFrame(
        detections_df.filter("track_id IS NOT NULL").limit(10).toArrow()
    )

    for load_id, df in enumerate([detections_df, incremental_df, incremental_df]):
        store.apply(load_id, df)

    track_ids = {row.track_id for row in incremental_df.collect()}
    assert [ids for _, ids in lookups] == [track_ids] * 2 and all(
        len(buckets) <= 10 for buckets, _ in lookups
    )


@pytest.mark.parametrize("feed", ["live_returns", "motion_reports"])
def test_late_message_reads_only_affected_track_rows(
    spark, small_dir, tmp_path, lookups, feed
):
    messages = pq.read_table(table_path(small_dir, feed))
    starts = read_table(spark, small_dir, "track_starts")
    late_row = next(
        row
        for row in messages.to_pylist()
        if row["track_id"] in ("TRK_00000000", "TARGET_000000")
    )

    for batch in (
        messages,
        pa.Table.from_pylist(
            [late_row | {messages.column_names[0]: -1}], messages.schema
        ),
    ):
        station.append_file(batch, tmp_path, feed)
        stream = read_feed(spark, tmp_path, feed)
        output = str(tmp_path / "output")
        job = (
            TrackSegmentsJob(stream, output)
            if feed == "live_returns"
            else DeadReckoningJob(stream, starts, output)
        )
        job.start().awaitTermination()

    assert lookups and all(
        len(buckets) == 1 and ids == {late_row["track_id"]} for buckets, ids in lookups
    )
