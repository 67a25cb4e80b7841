"""Probability calibration using exact isotonic regression.

The pool adjacent violators algorithm (PAVA) gives the same fit regardless of merge order. Each slice of a model's
scores is therefore pooled independently, and only the resulting blocks are merged in a second pass. Blocks have
distinct target rates, so ``n`` rows produce at most about ``n ** (2 / 3)`` of them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lead,
    lit,
    struct,
    when,
)

from echosift.functions.labels import has_label, has_probability
from echosift.operators.layout import alias_columns
from echosift.operators.metrics import filter_evaluable_scores
from echosift.operators.ordering import SLICE_COLUMN, SlicedOrder, last_non_null
from echosift.schema import TARGET
from echosift.session import add_library_to_worker_path, materialize

_SCORE_COLUMN = "target_probability"
# A block covers the scores from ``low`` to ``high``, which share the fitted value ``targets / rows``.
_BLOCK_COLUMNS = ("low", "high", "targets", "rows")


def calibrate_scores(
    scores: DataFrame, model_column: str = "model_name", id_column: str = "score_id"
) -> DataFrame:
    """Compute ``calibrated_probability`` for each valid probability, fitted on its model's labelled scores.

    Values are interpolated between fitted scores and clipped to the nearest endpoint outside the fitted range. The
    result is null for a model without labelled scores.
    """
    model_window = Window.partitionBy(model_column).orderBy("low")
    value = col("targets") / col("rows")
    step_fields = {
        "value": value,
        "next_low": lead("low").over(model_window),
        "next_value": lead(value).over(model_window),
    }
    start = when(lag("low").over(model_window).isNull(), -1.0).otherwise(col("low"))
    steps = _fit_isotonic_blocks(scores, model_column).select(
        model_column,
        start.alias(_SCORE_COLUMN),
        struct("high", *alias_columns(step_fields)).alias("step"),
    )
    # Step rows have a null id, so they sort before scores equal to the step's start.
    valid_scores = scores.filter(has_probability()).select(
        id_column, model_column, _SCORE_COLUMN
    )
    combined = valid_scores.unionByName(materialize(steps), allowMissingColumns=True)
    filled = SlicedOrder.sampled(
        combined, [model_column], [_SCORE_COLUMN, id_column]
    ).scan(combined, own=last_non_null(col("step")))
    fraction = greatest(
        (col(_SCORE_COLUMN) - col("own.high")) / expr("own.next_low - own.high"),
        lit(0.0),
    )
    calibrated = col("own.value") + fraction * expr(
        "coalesce(own.next_value - own.value, 0)"
    )
    return filled.filter(col("step").isNull()).select(
        *valid_scores.columns, calibrated.alias("calibrated_probability")
    )


def _fit_isotonic_blocks(scores: DataFrame, model_column: str) -> DataFrame:
    add_library_to_worker_path(scores.sparkSession)
    labelled = filter_evaluable_scores(scores).withColumnRenamed(_SCORE_COLUMN, "low")
    fields = {
        "high": col("low"),
        "targets": count_if(has_label(TARGET)),
        "rows": count("*"),
    }
    blocks = SlicedOrder.sampled(labelled, [model_column], ["low"]).sliced(
        labelled.groupBy(model_column, "low").agg(*alias_columns(fields))
    )
    for group_columns in ([model_column, SLICE_COLUMN], [model_column]):
        blocks = (
            blocks.select(*group_columns, *_BLOCK_COLUMNS)
            .repartition(*group_columns)
            .sortWithinPartitions(*group_columns, "low")
        )
        blocks = blocks.mapInArrow(
            partial(_pool_sorted_batches, key_width=len(group_columns)), blocks.schema
        )
    return blocks


def _pool_sorted_batches(
    batches: Iterator[pa.RecordBatch], key_width: int
) -> Iterator[pa.RecordBatch]:
    """Run PAVA on batches sorted by key and score, carrying the last group's blocks over to the next batch."""
    pending = []
    for batch in filter(len, batches):
        pooled, group_ids = _pool_adjacent_violators(
            pa.concat_batches([*pending, batch]), key_width
        )
        last_group_start = np.searchsorted(group_ids, group_ids[-1])
        yield pooled[:last_group_start]
        pending = [pooled[last_group_start:]]
    yield from pending


def _pool_adjacent_violators(
    blocks: pa.RecordBatch, key_width: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Merge adjacent blocks until values strictly increase within each group. Return the blocks and their group ids."""
    keys = [
        column.dictionary_encode("encode").indices.to_numpy()
        for column in blocks.columns[:key_width]
    ]
    group_ids = np.diff(keys, prepend=-1).any(axis=0).cumsum()
    starts = np.arange(len(blocks))
    target_counts = blocks["targets"].to_numpy()
    row_counts = blocks["rows"].to_numpy()
    while not (
        is_run_start := (np.diff(target_counts / row_counts, prepend=0) > 0)
        | (np.diff(group_ids[starts], prepend=0) > 0)
    ).all():
        run_starts = np.flatnonzero(is_run_start)
        starts = starts[run_starts]
        target_counts = np.add.reduceat(target_counts, run_starts)
        row_counts = np.add.reduceat(row_counts, run_starts)
    high = blocks["high"].take(np.append(starts[1:], len(blocks)) - 1)
    columns = [
        *blocks.take(starts).columns[: key_width + 1],
        high,
        target_counts,
        row_counts,
    ]
    return pa.record_batch(columns, schema=blocks.schema), group_ids[starts]
