"""Tests for materializing chained transformations in the shared checkpoint directory."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from echosift.session import materialize_steps
from echosift.sources import files


def make_recording_step(input_paths: list[str], id_expr):
    """Return a step that sets ``id`` to ``id_expr`` and records its first input file in ``input_paths``."""

    def step(df):
        input_paths.append(df.inputFiles()[0])
        return df.withColumn("id", id_expr)

    return step


@pytest.fixture
def source(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "source"))
    return spark.read.parquet(str(tmp_path / "source"))


def test_materialize_steps_deletes_only_intermediate_tables(spark, source):
    input_paths = []

    result_df = materialize_steps(
        source, [make_recording_step(input_paths, col("id") * 2)] * 3
    )

    assert sorted(row.id for row in result_df.collect()) == [0, 8, 16, 24, 32]
    assert [files.exists(spark, path) for path in input_paths] == [True, False, False]


def test_intermediate_table_is_retained_when_next_step_fails(spark, source):
    input_paths = []
    steps = [
        make_recording_step(input_paths, col("id") * 2),
        make_recording_step(input_paths, raise_error("stopped").cast("long")),
    ]

    with pytest.raises(PySparkException, match="stopped"):
        materialize_steps(source, steps)

    assert [files.exists(spark, path) for path in input_paths] == [True, True]
