"""Encode batches of text as token ids."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, filterfalse, islice, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from echosift.llm.text import Words

ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_BYTES = 96 << 20

_BYTES_PER_ENTRY = 130
_WORDS_PER_CALL = 512
# A plain word is a run of these Latin-1 letters followed by a run of these punctuation marks.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_MARKS = "!#$%&*,.:;?|"
_PROBE = f" Two  words,\tit's 12\n\n{_LETTERS}{_MARKS} {' '.join(map(''.join, product(_LETTERS, _MARKS)))} "


class Encoder:
    """A wrapper around a tokenizer from the ``tokenizers`` library.

    Lowercasing tokenizers that encode words independently use a much faster path: each word is encoded once and cached,
    and the letters and punctuation of a plain word are passed directly to the model. The fast path is enabled only if
    it matches the full tokenizer's ids on a probe string containing every plain character.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered: dict[str, bytes] = {"": b""}
        self._id_bytes = 0
        self.by_word = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._model = Tokenizer(self._tokenizer.model)
            byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
            vocab = self._model.get_vocab()
            self._model.pre_tokenizer = Sequence([WhitespaceSplit(), byte_level])
            self._ends_word = (
                np.bincount(
                    list(vocab.values()), [token.endswith(suffix) for token in vocab]
                )
                > 0
            )
            self.by_word = self._word_by_word(pa.array([_PROBE])) == [
                self._whole(_PROBE)
            ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids packed as `ID_TYPE`, without adding special tokens."""
        return (
            self._word_by_word(texts)
            if self.by_word
            else [self._whole(text) for text in texts.to_pylist()]
        )

    def _whole(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()

    def _word_by_word(self, texts: pa.Array) -> list[bytes]:
        words = Words.of(texts)
        suffixes = pc.utf8_ltrim(words.spellings, _LETTERS)
        is_plain = pc.equal(pc.ascii_ltrim(suffixes, _MARKS), "")
        letters = pc.utf8_lower(pc.ascii_rtrim(words.spellings, _MARKS))
        ids = pc.binary_join_element_wise(
            *(
                self._recall(pc.if_else(is_plain, part, ""), self._plain)
                for part in (letters, suffixes)
            ),
            self._recall(
                pc.if_else(is_plain, "", words.spellings), partial(map, self._whole)
            ),
            b"",
        )
        offsets = np.searchsorted(words.rows, np.arange(len(texts) + 1))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, ids.take(words.codes)), b""
        ).to_pylist()

    def _plain(self, parts: list[str]) -> Iterator[bytes]:
        for batch in batched(parts, _WORDS_PER_CALL):
            ids = np.array(self._model.encode(" ".join(batch)).ids, ID_TYPE)
            ends, data = (
                np.flatnonzero(self._ends_word[ids]) + 1
            ) * ID_TYPE.itemsize, ids.tobytes()
            encoded = [data[start:end] for start, end in pairwise([0, *ends.tolist()])]
            yield from (
                encoded if len(encoded) == len(batch) else map(self._whole, batch)
            )

    def _recall(
        self, parts: pa.Array, encode: Callable[[list[str]], Iterable[bytes]]
    ) -> pa.Array:
        # Estimate the cache size. A word uses about as much memory as its token ids.
        if (
            _BYTES_PER_ENTRY * len(self._remembered) + 2 * self._id_bytes
            > MAX_REMEMBERED_BYTES
        ):
            # Frequent words tend to be cached early, so evict the newer half.
            self._remembered = dict(
                islice(self._remembered.items(), len(self._remembered) // 2 + 1)
            )
            self._id_bytes = sum(map(len, self._remembered.values()))
        dict_array = parts.dictionary_encode()
        distinct_parts = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        cache_misses = list(filterfalse(self._remembered.__contains__, distinct_parts))
        encoded = list(encode(cache_misses))
        self._remembered.update(zip(cache_misses, encoded, strict=True))
        self._id_bytes += sum(map(len, encoded))
        return pa.array(
            list(map(self._remembered.__getitem__, distinct_parts)), pa.binary()
        ).take(dict_array.indices)
