"""Byte-level word features: hashes, `WindowNetwork` token ids and byte bigrams."""

import math
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from echosift.llm.window_network import WindowNetwork

_BYTES = 256
_WORD_BOUNDARY = _BYTES
# Axes: whether the word is capitalised, the current byte (or end of word), and the previous byte (or start of word).
PAIRS_SHAPE = (2, _BYTES + 1, _BYTES + 1)
_IS_LETTER = np.array([byte > 127 or chr(byte).isalnum() for byte in range(_BYTES)])

# The increment and the two multipliers of SplitMix64.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


class Spellings(NamedTuple):
    """Concatenated word bytes, with each word's start offset, end offset and capitalisation flag (0 or 1)."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_capital: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> Self:
        """Build from an array of words, which must be non-null and non-empty."""
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary())), b""
        )
        is_capital = (
            pc.utf8_is_upper(pc.utf8_slice_codeunits(words, 0, 1))
            .cast(pa.int64())
            .to_numpy()
        )
        lengths = pc.binary_length(words).to_numpy()
        ends = lengths.cumsum(dtype=np.int64)
        return cls(
            np.frombuffer(joined[0].as_py(), np.uint8).astype(np.int64),
            ends - lengths,
            ends,
            is_capital,
        )

    def hashes(self) -> np.ndarray:
        """Return a signed 64-bit hash of each word."""
        positions = np.arange(len(self.letters)) - self._for_each_byte(self.starts)
        return _mix_bits(
            self._sum_by_word(_mix_bits(positions * _BYTES + self.letters))
        ).view(np.int64)

    def tokens(self, hashes: np.ndarray, network: WindowNetwork) -> np.ndarray:
        """Return each word's token id: one digit from its prefix, one from its suffix, and the rest from its hash.

        Words that share a token are therefore similar in case, language and inflection, which context predicts best.
        The suffix includes a single trailing punctuation mark but not a run, so the network never learns to expect runs.
        """
        last_letter = np.maximum.reduceat(
            np.arange(len(self.letters)) * _IS_LETTER.take(self.letters), self.starts
        )
        has_punct_run = (
            (last_letter >= self.starts)
            & (self.ends - last_letter > 2)
            & _IS_LETTER[self.letters[last_letter]]
        )
        radix = network.side
        last_index = np.where(has_punct_run, last_letter, self.ends - 1)
        prefix = (
            self.letters[self.starts] * _BYTES
            + self.letters[np.minimum(self.starts + 1, last_index)]
        )
        suffix = (
            self.letters[last_index] * _BYTES
            + self.letters[np.maximum(last_index - 1, self.starts)]
        )
        prefix_digit = (
            _mix_bits(prefix).view(np.int64) % (radix // 2) * 2 + self.is_capital
        )
        return prefix_digit + radix * (
            _mix_bits(suffix).view(np.int64) % radix
            + radix * (hashes % (network.edge // radix**2))
        )

    def pair_counts(self) -> np.ndarray:
        """Return byte bigram counts as a flattened `PAIRS_SHAPE` array."""
        return np.bincount(
            np.concatenate(self._pairs()), minlength=math.prod(PAIRS_SHAPE)
        )

    def logarithms(self, bigram_log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log probability, given the output of `bigram_log_probabilities`."""
        byte_bigrams, end_bigrams = self._pairs()
        return self._sum_by_word(
            bigram_log_probs.take(byte_bigrams)
        ) + bigram_log_probs.take(end_bigrams)

    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bigram table indices for each byte and for each end of word."""
        previous = np.roll(self.letters, 1)
        width = _BYTES + 1
        previous[self.starts] = _WORD_BOUNDARY
        byte_bigrams = (
            self._for_each_byte(self.is_capital) * width + self.letters
        ) * width + previous
        return (
            byte_bigrams,
            (self.is_capital * width + _WORD_BOUNDARY) * width
            + self.letters[self.ends - 1],
        )

    def _sum_by_word(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)

    def _for_each_byte(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, self.ends - self.starts)


def bigram_log_probabilities(bigram_counts: np.ndarray) -> np.ndarray:
    """Fit a right-to-left bigram model: log P(case, last byte), then log P(byte | next byte, case)."""
    smoothed_counts = bigram_counts.reshape(PAIRS_SHAPE) + 0.01
    totals = smoothed_counts.sum(axis=2, keepdims=True)
    totals[:, _WORD_BOUNDARY] = totals[:, _WORD_BOUNDARY].sum()
    return np.log(smoothed_counts / totals).ravel()


def _mix_bits(values: np.ndarray) -> np.ndarray:
    mixed = values.view(np.uint64) * np.uint64(_GOLDEN) + np.uint64(_GOLDEN)
    mixed = (mixed ^ mixed >> 30) * np.uint64(_FIRST_MIX)
    mixed = (mixed ^ mixed >> 27) * np.uint64(_SECOND_MIX)
    return mixed ^ mixed >> 31
