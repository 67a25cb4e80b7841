"""A stored table of track profiles that follows the archive load by load, and stands in for it."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from echosift.operators.cleaning import normalize_returns
from echosift.operators.skew import hash_isin, lookup_join, salted_join
from echosift.operators.tracks import (
    PROFILE_COLUMNS,
    merge_moments,
    profile_from_moments,
    track_moments,
    filter_tracked,
    with_track_history,
)
from echosift.session import materialize, materialize_as_table, get_shuffle_partitions
from echosift.sources.keyed_table import KeyedTable


class ProfileStore:
    """Stores mergeable moments per track, so each load reads and writes only the rows for its own tracks."""

    def __init__(self, spark: SparkSession, path: str):
        self._moments = KeyedTable(spark, path, ["track_id"], clustered_by="track_id")

    @property
    def last_load(self) -> int | None:
        """The ID of the last completed load, used to resume after an interruption."""
        return self._moments.last_load

    def apply(self, load_id: int, detections: DataFrame) -> bool:
        """Upsert the next load, or return False if it was already applied. Load IDs must be consecutive from 0."""
        if self._moments.has_applied(load_id):
            return False
        expected_id = 0 if self.last_load is None else self.last_load + 1
        if load_id != expected_id:
            raise ValueError(
                f"Load {expected_id} has to be applied before load {load_id}."
            )
        moments = track_moments(normalize_returns(detections))
        if load_id:
            moments = materialize(moments)
            moments = merge_moments(moments, self._moments.read_matching(moments))
        self._moments.upsert(load_id, moments)
        return True

    def backfill(self, archive: DataFrame, num_loads: int = 3) -> None:
        """Backfill from a static archive in equal-width ID ranges. A rerun resumes after the last completed load."""
        for load_id, detections in enumerate(split_into_batches(archive, num_loads)):
            self.apply(load_id, detections)

    def profiles(self) -> DataFrame:
        """Return the current profile of every track, with its first and last timestamps."""
        return profile_from_moments(self._moments.read())

    def enrich(self, returns_df: DataFrame) -> DataFrame:
        """Left-join stored track profiles onto batch or streaming radar returns. Unknown tracks get nulls.

        Batch input reads only the profiles for its own tracks. Streaming input is joined to a snapshot of all profiles,
        with skewed tracks salted across all tasks. The stored profiles are not updated.
        """
        returns_df = returns_df.drop(*PROFILE_COLUMNS)
        if returns_df.isStreaming:
            profiles = materialize_as_table(
                self.profiles().select("track_id", *PROFILE_COLUMNS)
            )
            enriched_df = salted_join(
                returns_df, profiles, "track_id", _is_skewed_track(profiles)
            )
        else:
            profiles = profile_from_moments(self._moments_of(returns_df)).select(
                "track_id", *PROFILE_COLUMNS
            )
            enriched_df = lookup_join(returns_df, profiles, "track_id")
        return enriched_df.select(*returns_df.columns, *PROFILE_COLUMNS)

    def with_history(self, detections: DataFrame) -> DataFrame:
        """Add the cumulative track profile to each detection in the next load, up to and including that detection."""
        return with_track_history(
            normalize_returns(detections),
            None if self.last_load is None else self._moments_of(detections),
        )

    def _moments_of(self, returns_df: DataFrame) -> DataFrame:
        return self._moments.read_matching(
            materialize(filter_tracked(returns_df).select("track_id").distinct())
        )


def split_into_batches(archive: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split an archive into ``num_batches`` equal-width ``detection_id`` ranges, in arrival order."""
    min_id, max_id = (
        value or 0
        for value in archive.agg(F.min("detection_id"), F.max("detection_id")).first()
    )
    boundaries = [
        min_id + (max_id + 1 - min_id) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        archive.filter(col("detection_id").between(start, end - 1))
        for start, end in pairwise(boundaries)
    ]


def _is_skewed_track(profiles: DataFrame) -> Column:
    """Build a predicate matching tracks with at least half the average row count of a shuffle partition.

    At most twice as many tracks as there are partitions can qualify, which bounds the collect.
    """
    rows_per_partition = profiles.agg(
        F.sum("track_length")
    ).scalar() / get_shuffle_partitions(profiles.sparkSession)
    skewed_hashes = profiles.filter(
        2 * col("track_length") >= rows_per_partition
    ).select(xxhash64("track_id"))
    return hash_isin(["track_id"], (row[0] for row in skewed_hashes.collect()))
