"""Script that writes query results while making every task that reads a table fail once, halfway through."""

import sys
import uuid
from functools import partial
from pathlib import Path
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from echosift.llm import queries
from echosift.session import run_concurrently
from echosift.sources.tables import read_table
from tests.conftest import FAST_STARTUP_JVM_OPTIONS


def failing_table(
    spark: SparkSession, data_dir: str, name: str, log: Path
) -> DataFrame:
    def fail_once(batches):
        batches = list(batches)
        yield from batches[: len(batches) // 2]
        if TaskContext.get().attemptNumber() == 0:
            (
                log
                / f"{TaskContext.get().getLocalProperty('query')}-{uuid.uuid4().hex}.died"
            ).touch()
            raise OSError("This failure is made up for the test.")
        yield from batches[len(batches) // 2 :]

    df = read_table(spark, data_dir, name)
    return df.mapInArrow(fail_once, df.schema)


def main(data_dir: str, output_dir: str, *query_names: str) -> None:
    spark = (
        SparkSession.builder.master("local[5,2]")
        .config("spark.sql.shuffle.partitions", "3")
        # Small batches let downstream operators process some rows before the task fails.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", f"{output_dir}/shared")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")

    def write_result(name: str) -> None:
        spark.sparkContext.setLocalProperty("query", name)
        getattr(queries, name)(spark, data_dir).write.parquet(f"{output_dir}/{name}")

    with patch.object(
        queries, "read_table", partial(failing_table, log=Path(output_dir))
    ):
        run_concurrently(spark, write_result, query_names)


if __name__ == "__main__":
    main(*sys.argv[1:])
