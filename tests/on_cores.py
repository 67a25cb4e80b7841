"""Script that splits a dataset, fits a small random forest on a given number of cores and writes the scores."""

import sys

from pyspark.sql import SparkSession

from echosift.ml.holdout import Holdout
from echosift.ml.trees import RandomForest, with_probability
from echosift.session import materialize_as_table
from echosift.sources.datasets import read_dataset
from tests.conftest import FAST_STARTUP_JVM_OPTIONS


def main(cores: str, dataset_path: str, output_dir: str) -> None:
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", f"{output_dir}-shared")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    holdout = Holdout.of(read_dataset(spark, dataset_path))
    (forest,) = holdout.fit(RandomForest(max_depth=5, trees=5)).models.values()
    scores = with_probability(holdout.matrix, forest).select(
        "detection_id", "split", "range_m", "target_probability"
    )
    materialize_as_table(scores).write.parquet(output_dir)


if __name__ == "__main__":
    main(*sys.argv[1:])
