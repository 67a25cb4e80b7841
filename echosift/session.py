"""SparkSession setup and helpers for materializing intermediate results to shared storage that survives executor loss."""

import operator
import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from echosift.sources.files import ScratchFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
MAX_CONCURRENT_ACTIONS = 10
# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000

_SETTINGS_LOCK = threading.RLock()


def get_session(app_name: str = "echosift") -> SparkSession:
    """Get or create a session. On a cluster, set the master, memory and shuffle partitions via ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    _set_missing_settings(spark, get_local_mode_settings(spark))
    return spark


def get_local_mode_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for one shuffle partition per core in local mode, where the default 200 is slow, else ``{}``."""
    return (
        {SHUFFLE_SETTING: str(spark.sparkContext.defaultParallelism)}
        if _is_local(spark)
        else {}
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, used as the cluster's target parallelism."""
    return int(spark.conf.get(SHUFFLE_SETTING))


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library to the Python workers' ``PYTHONPATH`` so they can import it without installing it.

    This is sufficient on a single machine. On a cluster, ship the library to executors with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    library_root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if library_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, library_root])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, and make sure that checkpoints have a place.

    Only a single-machine session may leave the setting out, in which case it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="echosift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def with_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Return the same rows and partitions, with shuffle output reused by all consumers. Nothing else is persisted."""
    spark = df.sparkSession
    # Run ``createDataFrame(df.rdd)`` in the JVM, since the PySpark version would serialize every row through Python.
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def materialize_as_table(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Like `materialize`, but write a temporary Parquet table that is deleted on application exit.

    A checkpoint retains its plan's size estimate and partition count, both of which multiply with each iteration of a
    loop that joins or unions. A written table resets the estimate to its actual size and supports column pruning. The
    ``partition_by`` column moves to the end of the schema, and filters on it benefit from partition pruning.
    """
    return _write_scratch_table(df, partition_by)[0]


def materialize_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` to ``df`` in order, materializing each result as a scratch table for the next step.

    Each table is deleted as soon as the next is fully written, so at most two exist at a time.
    """
    previous_folder = None
    for step in steps:
        df, folder = _write_scratch_table(step(df))
        if previous_folder:
            previous_folder.release()
        previous_folder = folder
    return df


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply any ``settings`` not already set on the session. They are not reverted, because evaluation is lazy."""
    _set_missing_settings(spark, settings)


def limit_codegen_method_size(spark: SparkSession) -> None:
    """Make Spark skip whole-stage codegen when a generated method would be too large to JIT-compile."""
    apply_default_settings(
        spark, {METHOD_LIMIT_SETTING: str(MAX_COMPILED_METHOD_BYTES)}
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session, and unset them on exit."""
    with _SETTINGS_LOCK:
        applied_keys = _set_missing_settings(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions in a thread pool and return their results in input order.

    Fitting a tree model runs many short jobs in sequence, which on its own leaves executors idle between jobs.
    """
    # Wrap each call separately so that each thread gets its own copy of the caller's job group and scheduler pool.
    calls = [partial(inheritable_thread_target(spark)(action), item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        return list(pool.map(operator.call, calls))


def _write_scratch_table(
    df: DataFrame, partition_by: str | None = None
) -> tuple[DataFrame, ScratchFolder]:
    spark = df.sparkSession
    folder = ScratchFolder(spark, ensure_checkpoint_dir(spark))
    df.write.parquet(f"{folder.path}/rows", partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(f"{folder.path}/rows"), folder


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _set_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
