"""Univariate ROC AUC, measuring how well each feature separates targets from clutter.

Exact ROC AUC requires sorting every feature's values. With dozens of features, one row per value costs far more
than the sort itself, so values are shuffled as arrays: one per feature, class and slice of the feature's range.
Larger inputs increase the number of slices and tasks rather than their size.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, try_divide

from echosift.functions.labels import has_label
from echosift.operators.curves import auc_from_counts, merge_auc_counts
from echosift.operators.skew import MAX_SLICE_BITS, sample_for_balancing
from echosift.schema import TARGET

ROWS_PER_CHUNK = 250_000
ROWS_PER_SLICE = 250_000
VALUES_PER_TASK = 4_000_000

_RUNS = "feature string, slice int, is_target boolean, values array<double>, counts array<int>"
_WINS = "feature string, slice int, targets long, clutter long, wins double, target_sum double, clutter_sum double"
_SUMS = ("target_sum", "clutter_sum")


def feature_separation(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the univariate ROC AUC and per-class mean of each feature in a labelled matrix."""
    rows = matrix.select(has_label(TARGET).alias("is_target"), *features)
    count = matrix.count()
    num_partitions = max(
        math.ceil(count * len(features) / VALUES_PER_TASK),
        matrix.sparkSession.sparkContext.defaultParallelism,
    )
    slice_counts = _auc_counts_per_slice(
        _sorted_runs(rows, _compute_slice_boundaries(matrix.select(*features), count)),
        num_partitions,
    )
    merged_counts = merge_auc_counts(slice_counts, ["feature"], "slice", also_sum=_SUMS)
    all_features = matrix.sparkSession.tvf.explode(lit(list(features))).toDF("feature")
    return all_features.join(merged_counts, "feature", "left").select(
        "feature",
        auc_from_counts().alias("roc_auc"),
        try_divide("target_sum", "targets").alias("target_mean"),
        try_divide("clutter_sum", "clutter").alias("clutter_mean"),
    )


def _compute_slice_boundaries(values: DataFrame, count: int) -> dict[str, np.ndarray]:
    """Return per-feature boundaries that split the ``count`` rows into slices of roughly equal size."""
    bits = min(math.ceil(count / ROWS_PER_SLICE).bit_length(), MAX_SLICE_BITS)
    sample = sample_for_balancing(values, bits).toArrow()
    stride = max(sample.num_rows >> bits, 1)
    return {
        name: np.unique(np.sort(sample[name].to_numpy())[stride::stride])
        for name in values.columns
    }


def _sorted_runs(
    rows: DataFrame, boundaries_by_feature: dict[str, np.ndarray]
) -> DataFrame:
    """Pre-aggregate each chunk into sorted value counts, so that a frequent value is not shuffled once per row."""

    def aggregate_chunk(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
        is_target = chunk["is_target"].to_numpy()
        for feature, boundaries in boundaries_by_feature.items():
            column = chunk[feature].to_numpy()
            for label in (True, False):
                values, counts = np.unique(
                    column[is_target == label], return_counts=True
                )
                offsets = pa.array(
                    [0, *np.searchsorted(values, boundaries), len(values)], pa.int32()
                )
                num_slices = len(boundaries) + 1
                runs = {
                    "feature": pa.repeat(feature, num_slices),
                    "slice": np.arange(num_slices, dtype="int32"),
                    "is_target": pa.repeat(label, num_slices),
                    "values": pa.ListArray.from_arrays(offsets, values),
                    "counts": pa.ListArray.from_arrays(offsets, counts.astype("int32")),
                }
                yield pa.record_batch(runs).filter(np.diff(offsets) > 0)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= ROWS_PER_CHUNK:
                yield from aggregate_chunk(pa.Table.from_batches(chunk))
                chunk = []
        if chunk:
            yield from aggregate_chunk(pa.Table.from_batches(chunk))

    return rows.mapInArrow(aggregate_partition, _RUNS)


def _auc_counts_per_slice(runs: DataFrame, num_partitions: int) -> DataFrame:
    """Merge each slice's runs and count its target-clutter pairs where the target is greater. Ties count as half."""

    def compute_auc_counts(slice_runs: pa.Table) -> pa.Table:
        values, inverse_indices = np.unique(
            pc.list_flatten(slice_runs["values"]).to_numpy(), return_inverse=True
        )
        counts = pc.list_flatten(slice_runs["counts"]).to_numpy()
        is_target = (
            slice_runs["is_target"]
            .to_numpy()
            .repeat(pc.list_value_length(slice_runs["counts"]).to_numpy())
        )
        target_counts, clutter_counts = (
            np.bincount(inverse_indices, counts * mask).astype("int64")
            for mask in (is_target, ~is_target)
        )
        sum_terms = {
            "targets": target_counts,
            "clutter": clutter_counts,
            "wins": target_counts * (clutter_counts.cumsum() - clutter_counts / 2),
            "target_sum": values * target_counts,
            "clutter_sum": values * clutter_counts,
        }
        group_key = {name: slice_runs[name][:1] for name in ("feature", "slice")}
        return pa.table(
            group_key | {name: [terms.sum()] for name, terms in sum_terms.items()}
        )

    return (
        runs.repartition(num_partitions, "feature", "slice")
        .groupBy("feature", "slice")
        .applyInArrow(compute_auc_counts, _WINS)
    )
