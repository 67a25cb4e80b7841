import os
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from echosift.llm import tokens
from echosift.llm.packing import (
    PackingConfig,
    Piece,
    assemble_sequences,
    attention_cost,
    balance_steps,
    fill_windows,
    pack_documents,
)
from tests.llm.corpus import edge_case_rows, prose, table, with_clashing_columns

EDGE_CASE_TEXT = st.sampled_from(
    [" ", "\n", "'s", "İ", "Σ", "́", "̣", " ", "\x1c", "ᄀ", "ᅡ", "<|endoftext|>"]
)
PLAIN_TEXT = st.text("aZsßÉÿÐ×.,!|&", max_size=5)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / request.param


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return tokens.Encoder(tokenizer_file.read_text("utf-8"))


@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(EDGE_CASE_TEXT | PLAIN_TEXT | st.text(max_size=4)).map("".join),
        max_size=4,
    )
)
def test_word_cache_preserves_token_ids(encoder, plain_ids, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))

    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == list(
        map(plain_ids, texts)
    )


def test_per_word_encoding_is_enabled_only_for_word_tokenizers(encoder, tokenizer_file):
    assert encoder.by_word == tokenizer_file.name.startswith("word")


def test_cache_eviction_preserves_token_ids(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 1000)
    for text in map(prose, range(3)):
        assert np.frombuffer(
            encoder.encode(pa.array([text]))[0], "<u4"
        ).tolist() == plain_ids(text)


@settings(deadline=None, derandomize=True, database=None)
@given(lengths=st.lists(st.integers(1, 100), max_size=60))
def test_every_token_is_packed_once_and_at_most_one_window_is_partial(lengths):
    sequences = [
        (window, pieces)
        for window, tier in fill_windows(lengths, (4, 16, 32)).items()
        for pieces in tier
    ]
    packed = [
        (piece.document, piece.start + i)
        for _, pieces in sequences
        for piece in pieces
        for i in range(piece.length)
    ]
    padding = [
        window - sum(piece.length for piece in pieces) for window, pieces in sequences
    ]

    assert sorted(packed) == [
        (document, i) for document, length in enumerate(lengths) for i in range(length)
    ]
    assert min(padding, default=0) >= 0 and np.count_nonzero(padding) <= 1


def test_short_documents_fill_long_window_and_remainder_uses_short_tier():
    assert fill_windows([13, 3, 4, 2, 2], (4, 16)) == {
        16: [[Piece(13, 0, 0), Piece(3, 1, 0)]],
        4: [[Piece(4, 2, 0)], [Piece(2, 4, 0), Piece(2, 3, 0)]],
    }


def test_attention_cost_is_balanced_across_ranks_in_each_step():
    lengths = np.random.default_rng(0).integers(20, 512, 3000).tolist()

    *steps, _ = balance_steps(fill_windows(lengths, (512,))[512], ranks=4, per_rank=8)

    loads = np.array(
        [
            [sum(map(attention_cost, rank_batch)) for rank_batch in step]
            for step in steps
        ]
    )
    assert {len(rank_batch) for step in steps for rank_batch in step} == {8}
    assert (loads.max(axis=1) / loads.min(axis=1)).max() < 1.02


def test_pieces_reconstruct_documents_and_fill_sequences_contiguously(
    spark, tokenizer_file, plain_ids
):
    rows = [
        (seed, prose(seed, seed**2 % 700)) for seed in range(150)
    ] + edge_case_rows()
    config = PackingConfig(pool_bytes=200_000)

    pieces = pack_documents(
        with_clashing_columns(table(spark, rows)), str(tokenizer_file), config
    ).collect()

    documents = defaultdict(list)
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        entries = documents[piece.doc_id, piece.doc_tokens, piece["copy"]]
        assert piece.start == len(entries) and len(piece.ids) == 4 * piece.length
        entries += np.frombuffer(piece.ids, "<u4").tolist()
        sequences[piece.sequence_id, piece.window].append((piece.offset, piece.length))
    reconstructed = Counter((key[0], *ids) for key, ids in documents.items())
    assert reconstructed == Counter((row[0], *plain_ids(row[1]), 2) for row in rows)
    for (_, window), entries in sequences.items():
        offsets, lengths = zip(*sorted(entries))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= window
        )
    assert sum(piece.length for piece in pieces) > 0.98 * sum(
        window for _, window in sequences
    )
    repacked = pack_documents(
        table(spark, rows[::-1]).repartition(5), str(tokenizer_file), config
    ).collect()
    assert Counter(piece[:-1] for piece in repacked) == Counter(
        piece[:-1] for piece in pieces
    )


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert pack_documents(table(spark, []), str(tokenizer_file)).collect() == []


def test_sequences_contain_ordered_pieces_followed_by_padding(spark, tokenizer_file):
    pieces_df = pack_documents(
        table(spark, edge_case_rows()), str(tokenizer_file)
    ).cache()
    expected = defaultdict(list)
    for piece in pieces_df.orderBy("offset").collect():
        expected[piece.sequence_id].append(piece)

    sequences = assemble_sequences(pieces_df.orderBy("length"), pad_id=7).collect()

    assert sorted(sequence.sequence_id for sequence in sequences) == sorted(expected)
    assert any(sum(sequence.lengths) < sequence.window for sequence in sequences)
    for sequence in sequences:
        seq_pieces, padding = expected[sequence.sequence_id], np.full(
            sequence.window - sum(sequence.lengths), 7, "<u4"
        )
        assert (
            sequence.ids
            == b"".join(piece.ids for piece in seq_pieces) + padding.tobytes()
        )
        assert list(zip(sequence.doc_ids, sequence.lengths)) == [
            (piece.doc_id, piece.length) for piece in seq_pieces
        ]
    assert assemble_sequences(pieces_df.limit(0)).collect() == []


@pytest.mark.parametrize("seed", range(20))
def test_fill_windows_matches_reference_implementation(seed):
    tiers = (4, 8, 32)
    lengths = np.random.default_rng(seed).geometric(0.07, 60).tolist()
    pending = [
        (min(size - offset, 32), doc, offset)
        for doc, size in enumerate(lengths)
        for offset in range(0, size, 32)
    ]
    expected = {window: [] for window in tiers}
    while pending:
        capacity = min(window for window in tiers if window >= max(pending)[0])
        expected[capacity].append(sequence := [])
        while capacity and pending:
            length, doc, start = max(
                (piece for piece in pending if piece[0] <= capacity),
                default=min(pending),
            )
            pending.remove((length, doc, start))
            pending += [(length - capacity, doc, start + capacity)] * (
                length > capacity
            )
            sequence.append((min(length, capacity), doc, start))
            capacity -= sequence[-1][0]

    assert fill_windows(lengths, tiers) == expected
