"""Tests that results are unaffected by task retries, core count, partitioning and batch size."""

import subprocess
import sys
from pathlib import Path

import pytest

from echosift.llm import queries
from echosift.session import run_concurrently
from tests.compare import assert_same

NAMES = [
    "line_dedup",
    "embedding_dedup",
    "pii_surrogates",
    "quality_rules",
    "simhash_dedup",
    "temperature_mixing",
    "warc_round_trip",
    "language_id",
    "lm_scoring",
    "tiered_packing",
    "ranked_search",
]


@pytest.fixture(scope="module")
def runs(spark, small_dir, tmp_path_factory, side_by_side):
    """Return the output directory of a run with injected failures and the results of a baseline run."""
    output_dir = tmp_path_factory.mktemp("recovery")
    command = [
        sys.executable,
        "-m",
        "tests.llm.with_failing_tasks",
        small_dir,
        output_dir,
        *NAMES,
    ]
    retry_run = side_by_side.submit(
        subprocess.run, command, cwd=Path(__file__).parents[2], check=True, timeout=900
    )
    results = run_concurrently(
        spark, lambda name: getattr(queries, name)(spark, small_dir).toArrow(), NAMES
    )
    retry_run.result()
    return output_dir, dict(zip(NAMES, results))


@pytest.mark.parametrize("name", NAMES)
def test_task_retries_do_not_change_results(spark, runs, name):
    output_dir, baseline = runs

    assert any(output_dir.glob(f"{name}-*.died"))
    assert_same(spark.read.parquet(str(output_dir / name)), baseline[name])
