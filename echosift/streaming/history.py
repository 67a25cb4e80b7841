"""Jobs that enrich incoming detections with track features from stored profiles, without rescanning the archive."""

from pyspark.sql import DataFrame

from echosift.jobs.profile_store import ProfileStore, split_into_batches
from echosift.operators.cleaning import normalize_returns
from echosift.sources.keyed_table import AppendTable
from echosift.streaming.runner import AppendJob, BatchJob


def build_enrichment_job(feed: DataFrame, profiles_path: str, output: str) -> AppendJob:
    """Build a job that appends each radar return with its track profile from ``profiles_path``, as of job start."""
    return AppendJob(
        ProfileStore(feed.sparkSession, profiles_path).enrich(normalize_returns(feed)),
        output,
    )


class TrackHistoryJob(BatchJob):
    """Appends each detection with its point-in-time track profile and keeps the ``profiles`` store up to date.

    These are the track features available to a model at detection time, so later arrivals never change them.
    A profile covers all earlier batches, plus the current batch's detections up to the row's ``detection_id``.
    """

    def __init__(self, feed: DataFrame, output: str):
        super().__init__(normalize_returns(feed), output)
        self.table = AppendTable(self.spark, self.table_path)
        self.profiles = ProfileStore(self.spark, f"{output}/profiles")

    def result(self) -> DataFrame:
        return self.table.read()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Append the rows first, so a batch replayed after a restart never reads profiles that already include it.
        if not self.table.has_applied(batch_id):
            self.table.append(batch_id, self.profiles.with_history(batch))
        self.profiles.apply(batch_id, batch)


def replay_history(archive: DataFrame, output: str, num_batches: int = 3) -> DataFrame:
    """Replay a static archive through `TrackHistoryJob` in arrival order, to backfill a live job or get training data.

    Batches are written to ``output/feed``. A rerun resumes after the last completed batch.
    """
    spark = archive.sparkSession
    feed = AppendTable(spark, f"{output}/feed")
    for batch_id, detections in enumerate(split_into_batches(archive, num_batches)):
        feed.append(batch_id, detections)
        job = TrackHistoryJob(
            spark.readStream.schema(archive.schema).parquet(
                feed.path, recursiveFileLookup=True
            ),
            output,
        )
        job.start().awaitTermination()
    return job.result()
