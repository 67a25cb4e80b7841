from collections import Counter

import pyarrow as pa
import pytest

from echosift.llm.batches import SLICE_BYTES, map_batches, partial_sums_by_key

COUNTS_SCHEMA = pa.schema({"word": pa.string(), "uses": pa.int64()})
SLICES = [{"sea": 2, "ship": 1}, {}, {"sea": 1, "buoy": 4}, {"ship": 5}, {"sea": 3}]


def collect_running_sums(
    slices: list[dict[str, int]], limit: int
) -> list[tuple[str, int]]:
    tables = (
        pa.table([list(counts), list(counts.values())], schema=COUNTS_SCHEMA)
        for counts in slices
    )
    return [
        (row["word"], row["uses"])
        for batch in partial_sums_by_key(tables, "word", limit)
        for row in batch.to_pylist()
    ]


def test_partial_sums_emit_one_row_per_key():
    assert sorted(collect_running_sums(SLICES, 100)) == [
        ("buoy", 4),
        ("sea", 6),
        ("ship", 6),
    ]


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_early_flush_preserves_totals(limit):
    rows = collect_running_sums(SLICES, limit)

    assert len(rows) > 3
    assert sum((Counter(dict([row])) for row in rows), Counter()) == sum(
        map(Counter, SLICES), Counter()
    )


def test_empty_input_returns_no_sums():
    assert collect_running_sums([], 100) == collect_running_sums([{}], 100) == []


def test_map_batches_limits_batch_size_in_bytes(spark):
    def get_batch_sizes(batches):
        yield from (
            pa.record_batch({"rows": [batch.num_rows], "bytes": [batch.nbytes]})
            for batch in batches
        )

    texts = spark.range(3000, numPartitions=1).selectExpr(
        "rpad(string(id), 8000, ' sea') AS text"
    )

    batch_sizes = map_batches(texts, get_batch_sizes, "rows long, bytes long").collect()

    assert (
        sum(batch.rows for batch in batch_sizes) == 3000
        and max(batch.bytes for batch in batch_sizes) < 3 * SLICE_BYTES
    )
