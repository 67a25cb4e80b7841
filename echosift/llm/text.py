"""Vectorised word splitting and character classification for batches of text."""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maps each character class to its Unicode general categories.
CHARACTER_CLASSES = {
    "lower": ("Ll",),
    "upper": ("Lu", "Lt"),
    "uncased": ("Lm", "Lo"),
    "mark": ("Mn", "Mc", "Me"),
    "digit": ("Nd", "Nl", "No"),
    "space": ("Zs", "Zl", "Zp"),
    "punctuation": ("Pd", "Ps", "Pe", "Pi", "Pf", "Po"),
    "symbol": ("Pc", "Sm", "Sc", "Sk", "So"),
    "control": ("Cc", "Cf", "Cs", "Co", "Cn"),
}
CLASS_CODES = {name: code for code, name in enumerate(CHARACTER_CLASSES)}


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order. Words are delimited by ASCII whitespace."""

    spellings: pa.StringArray
    codes: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts into words. ``codes`` index into the distinct ``spellings``, and ``rows`` index into ``texts``."""
        word_lists = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.not_equal(word_lists.flatten(), "")
        encoded = word_lists.flatten().filter(is_non_empty).dictionary_encode()
        row_indices = pc.list_parent_indices(word_lists).filter(is_non_empty)
        return cls(
            encoded.dictionary.cast(pa.string()),
            encoded.indices.to_numpy().astype(np.int64),
            row_indices.to_numpy(),
        )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def character_classes(codepoints: np.ndarray) -> np.ndarray:
    """Return the `CLASS_CODES` value for each code point."""
    return _class_table().take(codepoints)


@cache
def _class_table() -> np.ndarray:
    codes = {
        category: CLASS_CODES[name]
        for name, categories in CHARACTER_CLASSES.items()
        for category in categories
    }
    table = np.fromiter(
        map(codes.get, map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))),
        np.uint8,
    )
    table[code_points("\t\n\v\f\r")] = CLASS_CODES["space"]
    # Unicode classifies these as punctuation, but they are rare in prose.
    table[code_points("#%&*@\\")] = CLASS_CODES["symbol"]
    return table
