"""Monitor streaming state growth. State is never evicted, so these metrics show how much disk a feed will need."""

import json
import logging
from threading import Condition

from pyspark.sql import DataFrame
from pyspark.sql.functions import try_divide
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from echosift.sources import files
from echosift.streaming.runner import StreamJob

logger = logging.getLogger(__name__)

_STATE_METRICS_SCHEMA = """batch bigint, step int, operator string, input_rows bigint, state_rows bigint, changed_rows bigint,
    written_bytes bigint, memory_bytes bigint"""
_LISTENER_TIMEOUT_SECONDS = 60


class StateGrowthListener(StreamingQueryListener):
    """Logs a job's state metrics after each micro-batch and writes them to the job's output directory."""

    def __init__(self, job: StreamJob):
        self.job = job
        self._ended_runs = set()
        self._change = Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """Do nothing, as there is no state to report yet."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.name != self.job.name:
            return
        metrics = [
            {
                "batch": progress.batchId,
                "step": step,
                "operator": state.operatorName,
                "input_rows": progress.numInputRows,
                "state_rows": state.numRowsTotal,
                "changed_rows": state.numRowsUpdated,
                "written_bytes": state.customMetrics.get("rocksdbTotalBytesWritten"),
                "memory_bytes": state.memoryUsedBytes,
            }
            for step, state in enumerate(reversed(progress.stateOperators))
        ]
        logger.info("The state of %s is now %s", self.job.output, metrics)
        files.write_text(
            self.job.spark,
            f"{_folder(self.job)}/{progress.batchId}.json",
            json.dumps(metrics),
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._change:
            self._ended_runs.add(str(event.runId))
            self._change.notify_all()

    def wait_for_end_of(self, query: StreamingQuery) -> None:
        """Wait for a stopped query's termination event, since listener events are delivered asynchronously."""
        run_id = query.runId
        with self._change:
            self._change.wait_for(
                lambda: run_id in self._ended_runs, _LISTENER_TIMEOUT_SECONDS
            )


def run_with_state_metrics(job: StreamJob, interval: str | None = None) -> DataFrame:
    """Run `StreamJob.start` to termination, recording metrics for `read_state_metrics`, and return the job's result."""
    listener = StateGrowthListener(job)
    job.spark.streams.addListener(listener)
    try:
        query = job.start(interval)
        query.awaitTermination()
        listener.wait_for_end_of(query)
    finally:
        job.spark.streams.removeListener(listener)
    return job.result()


def read_state_metrics(job: StreamJob) -> DataFrame:
    """Return one row per monitored micro-batch and stateful operator (``step``), across all restarts of a job.

    ``state_rows`` is the operator's total state row count after the batch. ``written_bytes`` is the uncompressed size
    of the ``changed_rows`` in RocksDB, and ``bytes_per_message`` divides it by the batch's ``input_rows``.
    """
    paths = [_folder(job)] if files.exists(job.spark, _folder(job)) else []
    metrics = job.spark.read.schema(_STATE_METRICS_SCHEMA).json(paths)
    return metrics.withColumn(
        "bytes_per_message", try_divide("written_bytes", "input_rows")
    )


def _folder(job: StreamJob) -> str:
    return f"{job.output}/state_growth"
