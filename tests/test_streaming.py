"""Tests that streaming jobs match batch results across incremental input, restarts and batch replays."""

from pathlib import Path

import pyarrow as pa
import pytest

from echosift.plans import streams
from echosift.sources.tables import read_feed, read_table
from echosift.streaming import returns, scores
from echosift.streaming.growth import run_with_state_metrics, read_state_metrics
from echosift.streaming.reckoning import DeadReckoningJob
from tests import station
from tests.compare import assert_same, run_sql

JOBS = {
    "validation": (returns.validation, "live_returns", streams.STREAM_VALIDATE_SQL),
    "track profiles": (
        returns.track_profiles,
        "live_returns",
        streams.STREAM_TRACK_PROFILE_SQL,
    ),
    "hourly activity": (
        returns.hourly_activity,
        "live_returns",
        streams.STREAM_HOURLY_ACTIVITY_SQL,
    ),
    "track segments": (
        returns.TrackSegmentsJob,
        "live_returns",
        streams.STREAM_TRACK_SEGMENTS_SQL,
    ),
    "vessel positions": (
        DeadReckoningJob,
        "motion_reports",
        streams.STREAM_DEAD_RECKON_SQL,
    ),
    "model metrics": (
        scores.model_metrics,
        "score_log",
        streams.STREAM_MODEL_METRICS_SQL,
    ),
    "model agreement": (
        scores.model_agreement,
        "score_log",
        streams.STREAM_MODEL_AGREEMENT_SQL,
    ),
}
TIME_COLUMNS = {
    "live_returns": "ts_iso",
    "motion_reports": "reported_at",
    "score_log": "scored_at",
}


def make_arrival_batches(table_name: str) -> list[pa.Table]:
    """Split a table into three batches: earlier rows, later rows, and late data from all but the earliest days."""
    table = station.awkward_tables()[table_name].sort_by(TIME_COLUMNS[table_name])
    late = range(table.num_rows // 3, table.num_rows, 5)
    on_time = sorted(set(range(table.num_rows)) - set(late))
    return [
        table.take(indices)
        for indices in (
            on_time[: len(on_time) // 2],
            on_time[len(on_time) // 2 :],
            list(late),
        )
    ]


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def outcomes(spark, awkward_dir, tmp_path_factory, side_by_side, selected_cases):
    def run_job(name: str, work_dir: Path) -> pa.Table:
        make_job, table, _ = JOBS[name]
        static_dfs = (
            [read_table(spark, awkward_dir, "track_starts")]
            if make_job is DeadReckoningJob
            else []
        )
        for batch_index, batch in enumerate(make_arrival_batches(table)):
            station.append_file(batch, work_dir, table)
            result_df = make_job(
                read_feed(spark, work_dir, table), *static_dfs, str(work_dir / "output")
            ).catch_up()
            if batch_index == 1:
                delete_last_commit(work_dir / "output")
        return result_df.toArrow()

    job_names = [case["name"] for case in selected_cases]
    return {
        name: side_by_side.submit(run_job, name, tmp_path_factory.mktemp("stream"))
        for name in job_names
    }


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unaffected_by_batching_and_restarts(outcomes, awkward_dir, name):
    assert_same(outcomes[name].result(), run_sql(awkward_dir, JOBS[name][2]))


def test_state_metrics_are_reported_per_batch_across_restarts(spark, tmp_path):
    seen_ids, expected = set(), []
    for batch_index, batch in enumerate(make_arrival_batches("live_returns")):
        station.append_file(batch, tmp_path, "live_returns")
        job = returns.validation(
            read_feed(spark, tmp_path, "live_returns"), str(tmp_path / "output")
        )
        assert read_state_metrics(job).count() == batch_index
        run_with_state_metrics(job)
        new_ids = set(batch["message_id"].to_pylist()) - seen_ids
        seen_ids |= new_ids
        expected.append(
            (batch_index, 0, "dedupe", batch.num_rows, len(seen_ids), len(new_ids))
        )

    metrics = sorted(read_state_metrics(job).collect())

    assert [row[:6] for row in metrics] == expected
    assert all(8 < row.written_bytes / row.changed_rows < 100 for row in metrics)


def test_live_feed_jobs_keep_one_state_row_per_message(spark, small_dir):
    metrics = streams.stream_state_growth(spark, small_dir).toPandas()

    num_ids = (
        read_table(spark, small_dir, "live_returns")
        .select("message_id")
        .distinct()
        .count()
    )
    assert (
        metrics.job.nunique() == 3
        and metrics.state_rows.max() == num_ids
        and (metrics.bytes_per_message > 0).all()
    )
