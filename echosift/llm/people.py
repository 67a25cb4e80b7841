"""Detect person names using context and corpus word statistics in addition to a name list.

A run of capitalised words is treated as a name if it has a title, a middle initial or a known given name. For other
short runs in prose, the name starts at the first word that is rarely lowercase in the corpus. Each name part is then
matched throughout its document, including inflected forms, and in all other documents unless it is a common word.
"""

import string
import zlib
from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    crc32,
    expr,
    inline,
    inline_outer,
    lit,
    min_by,
    mode,
    nullif,
    struct,
)

from echosift.llm.batches import (
    Batches,
    map_batches,
    apply_text_udf,
    sanitized_text,
    partial_sums_by_key,
    slice_text_batches,
)
from echosift.llm.documents import KEY, key_columns
from echosift.llm.names import GIVEN, GIVEN_NAMES, SURNAME, TITLES, base_forms
from echosift.llm.text import Words
from echosift.operators.skew import group_join
from echosift.session import materialize_as_table

# A word is considered common if at least this fraction of its occurrences is lowercase.
COMMON_WORD_SHARE = 0.1
# An inferred name is matched in other documents only if at least this fraction of its occurrences is in full names.
ATTESTED_SHARE = 0.01
# Lowercase particles that appear within surnames.
PARTICLES = (
    "al bin da das de del della den der di dos du ibn la le ten ter van von".split()
)
# A preceding article or a word from NON_PERSON_WORDS indicates a thing or place rather than a person.
ARTICLES = "a an the this das dem den der des die ein eine el la las los un una le les une".split()
NON_PERSON_WORDS = """Agency Airport Association Avenue Bank Bay City College Company Corporation Council County Court
    Foundation Group Hospital Inc Institute Island Kingdom Lake Licence License Ltd Ministry Mount Museum Park Policy
    Republic River Road School Society States Station Street Union University""".split()

_MAX_RUN_WORDS = 4
_MAX_NAME_WORDS = 3
_CONTEXT_CHARS = 40
_FILTER_BITS = 1 << 24
_PUNCTUATION = string.punctuation + "«»‘’‚“”„…¡¿–—"

_TITLE = rf"(?:{'|'.join(TITLES)})"
_PARTICLES = rf"(?:(?:{'|'.join(PARTICLES)}) ){{0,2}}"
_NAME_WORD = r"(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]+(?:-\p{Lu}[\p{L}\p{M}]+)?\b"
_NAME_PART = rf"(?!{_TITLE}\b)(?P<word>{_NAME_WORD})"
_INITIALS = r"(?:\p{Lu}\. ?){0,3}"
_TITLE_PREFIX = rf"(?:(?P<title>{_TITLE})\.? ){{1,3}}{_INITIALS}"
_NAME_RUN = regex.compile(
    rf"\b(?:{_TITLE_PREFIX})?{_NAME_PART}(?: {_INITIALS}{_PARTICLES}{_NAME_PART})*"
)
_CAPITALISED = regex.compile(rf"\b{_NAME_WORD}")
_AFTER_ARTICLE = regex.compile(rf"(?i)(?<=\b(?:{'|'.join(ARTICLES)}) )")
_LOWER_CASE_WORD = regex.compile(r"\b\p{Ll}")
# Uses RE2 syntax. Texts that do not match cannot contain a candidate name.
_NAME_RUN_PREFILTER = (
    rf"\p{{Lu}}[\p{{L}}\p{{M}}]+ {_PARTICLES}\p{{Lu}}|{_TITLE}\. \p{{Lu}}"
)

_CANDIDATE_FIELDS = {
    "run": pa.int64(),
    "place": pa.int64(),
    "value": pa.string(),
    "kind": pa.string(),
    "is_sure": pa.bool_(),
}
_BASE_FORM_FIELDS = {
    "start": pa.int64(),
    "end": pa.int64(),
    "choice": pa.int64(),
    "value": pa.string(),
}


class _WordBloomFilter(NamedTuple):
    """Fixed-size, single-hash Bloom filter that drops most non-matching words before a join. No false negatives."""

    bits: bytes

    @classmethod
    def of(cls, words: DataFrame) -> Self:
        bit_indices = words.select(
            (crc32("value") % _FILTER_BITS).cast("int").alias("place")
        )
        byte_masks = (
            bit_indices.groupBy(expr("place div 8"))
            .agg(expr("bit_or(shiftleft(1, place % 8))"))
            .toArrow()
        )
        bits = np.zeros(_FILTER_BITS // 8, np.uint8)
        bits[byte_masks[0].to_numpy()] = byte_masks[1].to_numpy()
        return cls(bits.tobytes())

    def may_hold(self, word: bytes) -> bool:
        bit_index = zlib.crc32(word) % _FILTER_BITS
        return bool(self.bits[bit_index // 8] >> bit_index % 8 & 1)


def find_names(docs: DataFrame) -> DataFrame:
    """Return the document key, ``start``, ``end``, ``kind`` and ``value`` for each mention of a name part.

    Each ``value`` is lowercase and is assigned one kind across the corpus, by majority vote over its contexts.
    """
    parts = _extract_name_parts(docs)
    kind = coalesce(mode(nullif("kind", lit(GIVEN)), deterministic=True), lit(GIVEN))
    is_attested = bool_or("is_sure") | (
        count("*") >= ATTESTED_SHARE * coalesce(F.max("uses"), lit(0))
    )
    is_standalone = (is_attested & ~bool_or("is_everyday")).alias("stands_alone")
    names = materialize_as_table(
        parts.groupBy("value").agg(kind.alias("kind"), is_standalone)
    )
    doc_names = parts.select(*KEY, "value", lit(True).alias("is_introduced")).distinct()
    return (
        group_join(
            _find_candidate_mentions(docs, names, doc_names), names, ["value"], "inner"
        )
        .groupBy(*KEY, "value", "kind", "stands_alone")
        .agg(collect_set(struct("start", "end", "choice")).alias("places"))
        .join(doc_names, [*KEY, "value"], "left")
        .filter("is_introduced OR stands_alone")
        .select(*KEY, "kind", "value", inline("places"))
        .groupBy(*KEY, "start", "end")
        .agg(
            *(
                min_by(col_name, "choice").alias(col_name)
                for col_name in ("kind", "value")
            )
        )
    )


def _find_candidate_mentions(
    docs: DataFrame, names: DataFrame, doc_names: DataFrame
) -> DataFrame:
    """Return a superset of all mentions. Non-standalone names are searched for only in their source documents."""
    doc_scoped_keys = doc_names.select(concat_ws(" ", "value", "digest"))
    search_filter = _WordBloomFilter.of(
        names.filter("stands_alone").select("value").union(doc_scoped_keys)
    )
    match_fn = partial(
        _match_base_forms, known=_WordBloomFilter.of(names), sought=search_filter
    )
    match_type = "array<struct<start long, end long, choice long, value string>>"
    matches = inline_outer(
        apply_text_udf(match_fn, match_type, col("text"), col("digest"))
    )
    texts = _docs_to_search(docs, names).select(*key_columns(), sanitized_text())
    return materialize_as_table(texts.select(*KEY, matches).filter("value IS NOT NULL"))


def _extract_name_parts(docs: DataFrame) -> DataFrame:
    """Extract each document's name parts, with their kind and a common-word flag."""
    candidate_type = "array<struct<run long, place long, value string, kind string, is_sure boolean>>"
    matches = inline_outer(
        apply_text_udf(_extract_candidates, candidate_type, sanitized_text())
    )
    candidates = materialize_as_table(
        docs.select(*key_columns(), matches).filter("value IS NOT NULL").distinct()
    )
    with_usage = group_join(
        candidates, _compute_word_usage(docs, candidates), ["value"]
    ).fillna(False, "is_everyday")
    can_start_name = ~col("is_everyday") & (col("kind") != SURNAME)
    name_started = bool_or(can_start_name).over(
        Window.partitionBy(*KEY, "run").orderBy("place")
    )
    return materialize_as_table(
        with_usage.withColumn("has_begun", name_started).filter("is_sure OR has_begun")
    )


def _compute_word_usage(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute each candidate word's corpus frequency (``uses``) and common-word flag (``is_everyday``)."""
    candidate_filter = _WordBloomFilter.of(candidates)

    def count_words(batches: Batches) -> Batches:
        return partial_sums_by_key(
            (
                _count_cases(batch, candidate_filter)
                for batch in slice_text_batches(batches)
            ),
            "value",
        )

    texts = _docs_to_search(docs, candidates).select(sanitized_text())
    counts = map_batches(
        texts, count_words, "value string, uses long, in_lower_case long"
    )
    is_common = (F.sum("in_lower_case") >= COMMON_WORD_SHARE * F.sum("uses")).alias(
        "is_everyday"
    )
    return materialize_as_table(
        counts.groupBy("value").agg(is_common, F.sum("uses").alias("uses"))
    )


def _docs_to_search(docs: DataFrame, sought: DataFrame) -> DataFrame:
    """Return ``docs``, or an empty DataFrame if there are no search terms."""
    return docs.limit(0) if sought.isEmpty() else docs


def _extract_candidates(texts: pa.Array) -> pa.Array:
    flagged_texts = zip(
        texts, pc.match_substring_regex(texts, _NAME_RUN_PREFILTER).to_pylist()
    )
    runs = (
        _NAME_RUN.finditer(text.as_py()) if may_have_name else ()
        for text, may_have_name in flagged_texts
    )
    return pa.array(
        [
            [part for run in doc_runs for part in _iter_candidate_parts(run)]
            for doc_runs in runs
        ],
        pa.list_(pa.struct(_CANDIDATE_FIELDS)),
    )


def _iter_candidate_parts(
    run: regex.Match,
) -> Iterator[tuple[int, int, str, str, bool]]:
    """Yield the candidate name parts in a run of capitalised words."""
    words = [word.lower() for word in run.captures("word")]
    starts = run.starts("word")
    titles = run.captures("title")
    genders = [
        next(filter(None, map(GIVEN_NAMES.get, base_forms(word))), GIVEN)
        for word in words
    ]
    confident_starts = [
        pos
        for pos in range(len(words) - 1)
        if words[pos] != words[pos + 1]
        and (genders[pos] != GIVEN or "." in run.string[starts[pos] : starts[pos + 1]])
    ]
    if titles:
        confident_starts, genders[0] = [0, *confident_starts], next(
            (TITLES[title] for title in titles if TITLES[title] != GIVEN), genders[0]
        )
    if len(words) > _MAX_RUN_WORDS:
        name_spans = [range(first, first + 2) for first in confident_starts]
    elif confident_starts:
        name_spans = [range(confident_starts[0], len(words))[:_MAX_NAME_WORDS]]
    else:
        name_spans = (
            [range(len(words))]
            if len(words) > 1 and _is_likely_person_name(run)
            else []
        )
    for span in name_spans:
        for pos in span:
            yield run.start(), pos, words[pos], (
                SURNAME if pos == span[-1] else genders[pos]
            ), bool(confident_starts)


def _is_likely_person_name(run: regex.Match) -> bool:
    words, text = run.captures("word"), run.string
    before = text[max(run.start() - _CONTEXT_CHARS, 0) : run.start()].rpartition("\n")[
        2
    ]
    after = text[run.end() : run.end() + _CONTEXT_CHARS].partition("\n")[0]
    return (
        len(set(words)) == len(words)
        and not any(
            word.isupper() or word in NON_PERSON_WORDS or word.lower() in ARTICLES
            for word in words
        )
        and not _AFTER_ARTICLE.match(text, run.start())
        and bool(_LOWER_CASE_WORD.search(f"{before} {after}"))
    )


def _count_cases(batch: pa.RecordBatch, candidate_filter: _WordBloomFilter) -> pa.Table:
    words = Words.of(batch["text"])
    trimmed = pc.utf8_trim(words.spellings, _PUNCTUATION)
    lowercased = pc.utf8_lower(trimmed)
    frequencies = pa.array(np.bincount(words.codes))
    counts = pa.table(
        {
            "value": lowercased,
            "uses": frequencies,
            "in_lower_case": pc.if_else(pc.equal(trimmed, lowercased), frequencies, 0),
        }
    )
    return counts.filter(
        np.fromiter(
            map(
                candidate_filter.may_hold, counts["value"].cast(pa.binary()).to_numpy()
            ),
            bool,
        )
    )


def _match_base_forms(
    texts: pa.Array,
    digests: pa.Array,
    known: _WordBloomFilter,
    sought: _WordBloomFilter,
) -> pa.Array:
    """For each text, return the spans and base forms of capitalised words that may match a name in scope for it."""

    @cache
    def get_known_forms(word: str) -> list[tuple[int, str]]:
        return [
            (rank, form)
            for rank, form in enumerate(base_forms(word.lower()))
            if known.may_hold(form.encode())
        ]

    def find_matches(text: str, digest: int) -> list[tuple[int, int, int, str]]:
        return [
            (*word.span(), rank, form)
            for word in _CAPITALISED.finditer(text)
            for rank, form in get_known_forms(word[0])
            if sought.may_hold(form.encode())
            or sought.may_hold(f"{form} {digest}".encode())
        ]

    return pa.array(
        map(find_matches, texts.to_pylist(), digests.to_pylist()),
        pa.list_(pa.struct(_BASE_FORM_FIELDS)),
    )
