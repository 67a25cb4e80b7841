"""Hierarchical packing of documents into sequences of several context sizes.

Attention cost is quadratic in piece length, so short documents are best trained in short windows, and each training
step should balance its load across devices. Documents are randomly bucketed into pools that fit in a task's memory.
Within each pool:

1. Assign each document to the smallest tier that fits. Split longer ones into full windows and assign the remainder.
2. Starting with the largest tier, fill each window with the longest pieces of its tier that fit.
3. Fill the remaining space from smaller tiers, then close any gap by splitting the shortest pending piece.
4. Group sequences of the same tier and similar cost into steps, and balance each step's cost across its ranks.
"""

from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, count
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    rpad,
    sort_array,
    struct,
)

from echosift.llm.batches import (
    Batches,
    map_batches,
    sanitized_text,
    group_sorted_batches,
    slice_text_batches,
)
from echosift.llm.documents import (
    KEY,
    estimate_num_buckets,
    assign_random_bucket,
    key_columns,
)
from echosift.llm.tokens import ID_TYPE, Encoder
from echosift.session import get_shuffle_partitions

_INTEGER_COLUMNS = [
    "doc_id",
    "copy",
    "doc_tokens",
    "start",
    "length",
    "sequence_id",
    "offset",
    "window",
    "step_id",
    "rank",
]
_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)
_IDS_PER_POOL = 1 << 32
_POOLS_PER_TASK = 4


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: ascending context sizes, the end-of-document token id and the number of ranks per step.
    Each rank's token budget per step is the size of the largest window."""

    tiers: tuple[int, ...] = (512, 1024, 2048, 4096)
    end_id: int = 2
    ranks: int = 8
    pool_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or self.tiers[0] < 1
            or list(self.tiers) != sorted(set(self.tiers))
            or self.ranks < 1
        ):
            raise ValueError(
                "Tiers must be positive and rising, and a step needs a rank."
            )


class Piece(NamedTuple):
    """A span of ``length`` token ids at offset ``start`` of the document with pool index ``document``."""

    length: int
    document: int
    start: int


class _Document(NamedTuple):
    doc_id: int | None
    copy: int
    ids: bytes


def pack_documents(
    docs: DataFrame, tokenizer_file: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ``ids`` as little-endian uint32.

    A document is encoded as its full text followed by ``end_id``, ``doc_tokens`` tokens in total, and each token
    belongs to exactly one piece. A piece covers ``length`` tokens from ``start`` and is placed at ``offset`` in
    sequence ``sequence_id``. That sequence has size ``window`` and is assigned to ``rank`` in step ``step_id``. Only
    the last sequence of each pool may be partially filled.

    Null or empty text is encoded as just ``end_id``. Every row is packed, even with a null id; ``copy`` numbers
    duplicate rows with the same id and text. Ties are broken by id, and the result does not depend on the cluster or
    row order. Other columns are ignored, and empty input produces empty output.
    """
    num_pools = estimate_num_buckets(docs, packing.pool_bytes)
    num_partitions = max(
        num_pools // _POOLS_PER_TASK, get_shuffle_partitions(docs.sparkSession)
    )
    pools_df = docs.select(
        assign_random_bucket(num_pools).alias("pool"),
        *key_columns(),
        "doc_id",
        sanitized_text(),
    )
    copy_index = (
        row_number().over(Window.partitionBy("pool", *KEY).orderBy("doc_id")) - 1
    )
    pools_df = (
        pools_df.repartition(num_partitions, "pool")
        .withColumn("copy", copy_index)
        .sortWithinPartitions("pool", *KEY)
    )
    pack = partial(
        _pack_pools, definition=Path(tokenizer_file).read_text("utf-8"), packing=packing
    )
    return map_batches(
        pools_df,
        pack,
        ", ".join([*(f"{name} long" for name in _INTEGER_COLUMNS), "ids binary"]),
    )


def assemble_sequences(pieces_df: DataFrame, pad_id: int = 0) -> DataFrame:
    """Assemble the pieces from `pack_documents` into one training-ready row per sequence.

    ``ids`` concatenates the pieces in order, padded with ``pad_id`` to the ``window`` size. ``lengths`` gives the
    attention boundaries and the start of the padding. ``doc_ids`` holds each piece's document id, which may be null.
    Other columns are ignored, and empty input produces empty output.
    """
    group_keys = ["step_id", "rank", "sequence_id", "window"]
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    sequences_df = pieces_df.groupBy(*group_keys).agg(sorted_pieces.alias("pieces"))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded = rpad(
        ids,
        (col("window") * ID_TYPE.itemsize).cast("int"),
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences_df.select(
        *group_keys,
        padded.alias("ids"),
        col("pieces.length").alias("lengths"),
        col("pieces.doc_id").alias("doc_ids"),
    )


def fill_windows(
    lengths: list[int], tiers: tuple[int, ...]
) -> dict[int, list[list[Piece]]]:
    """Pack documents of the given lengths into sequences by tier. Only the last one built may be partially filled."""
    pending: list[list[Piece]] = [[] for _ in tiers]

    def enqueue(piece: Piece) -> None:
        insort(pending[bisect_right(tiers, piece.length - 1)], piece)

    def build_sequence(tier_index: int) -> list[Piece]:
        pieces, remaining = [], tiers[tier_index]
        for queue in reversed(pending[: tier_index + 1]):
            while num_fitting := bisect_right(
                queue, remaining, key=attrgetter("length")
            ):
                pieces.append(queue.pop(num_fitting - 1))
                remaining -= pieces[-1].length
        if remaining and any(pending):
            shortest = next(filter(None, pending)).pop(0)
            pieces.append(shortest._replace(length=remaining))
            enqueue(
                Piece(
                    shortest.length - remaining,
                    shortest.document,
                    shortest.start + remaining,
                )
            )
        return pieces

    for doc_index, length in enumerate(lengths):
        for start in range(0, length, tiers[-1]):
            enqueue(Piece(min(length - start, tiers[-1]), doc_index, start))
    sequences = {window: [] for window in tiers}
    for tier_index in reversed(range(len(tiers))):
        while pending[tier_index]:
            sequences[tiers[tier_index]].append(build_sequence(tier_index))
    return sequences


def balance_steps(
    sequences: list[list[Piece]], ranks: int, per_rank: int
) -> Iterator[list[list[list[Piece]]]]:
    """Group sequences of similar cost into steps, greedily assigning each to the least loaded rank with capacity."""
    for step in batched(
        sorted(sequences, key=attention_cost, reverse=True), ranks * per_rank
    ):
        assignments, loads = [[] for _ in range(ranks)], [0] * ranks
        for sequence in step:
            rank = min(
                (rank for rank in range(ranks) if len(assignments[rank]) < per_rank),
                key=loads.__getitem__,
            )
            assignments[rank].append(sequence)
            loads[rank] += attention_cost(sequence)
        yield assignments


def attention_cost(sequence: list[Piece]) -> int:
    """Count the token pairs that attend to each other when attention is restricted to each piece."""
    return sum(piece.length**2 for piece in sequence)


def _pack_pools(batches: Batches, definition: str, packing: PackingConfig) -> Batches:
    encoder = None
    for pool, pool_batches in group_sorted_batches(batches, "pool"):
        encoder = encoder or Encoder(definition)
        sequence_ids = count(pool * _IDS_PER_POOL)
        step_ids = count(pool * _IDS_PER_POOL)
        for documents in _encode_documents(pool_batches, encoder, packing):
            lengths = [len(document.ids) // ID_TYPE.itemsize for document in documents]
            for window, sequences in fill_windows(lengths, packing.tiers).items():
                for step in balance_steps(
                    sequences, packing.ranks, packing.tiers[-1] // window
                ):
                    rows = _iter_step_rows(
                        step, documents, sequence_ids, window, next(step_ids)
                    )
                    yield pa.record_batch(list(zip(*rows)), schema=_SCHEMA)


def _encode_documents(
    batches: Batches, encoder: Encoder, packing: PackingConfig
) -> Iterator[list[_Document]]:
    """Yield a pool's tokenized documents in one chunk, or in several if duplicate rows have made the pool too large."""
    end_token = np.array([packing.end_id], ID_TYPE).tobytes()
    documents, buffered_bytes = [], 0
    for batch in slice_text_batches(batches):
        encoded = encoder.encode(batch["text"])
        for doc_id, copy_index, ids in zip(
            batch["doc_id"].to_pylist(), batch["copy"].to_pylist(), encoded
        ):
            documents.append(_Document(doc_id, copy_index, ids + end_token))
            buffered_bytes += len(ids) + 64
            if buffered_bytes > 4 * packing.pool_bytes:
                yield documents
                documents, buffered_bytes = [], 0
    yield documents


def _iter_step_rows(
    step: list[list[list[Piece]]],
    documents: list[_Document],
    sequence_ids: Iterator[int],
    window: int,
    step_id: int,
) -> Iterator[tuple]:
    itemsize = ID_TYPE.itemsize
    for rank, sequences in enumerate(step):
        for sequence, sequence_id in zip(sequences, sequence_ids):
            offset = 0
            for length, doc_index, start in sequence:
                doc_id, copy_index, ids = documents[doc_index]
                piece_ids = ids[start * itemsize : (start + length) * itemsize]
                yield doc_id, copy_index, len(
                    ids
                ) // itemsize, start, length, sequence_id, offset, window, step_id, rank, piece_ids
                offset += length
