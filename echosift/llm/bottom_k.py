"""Document fingerprints as bottom-k sketches (Broder, 1997), using built-in Spark functions.

A sketch is the ascending array of the ``k`` smallest distinct hashes of a text's shingles, which gives a uniform sample
that is consistent across texts. The sketch of a union is therefore the bottom k of its inputs' sketches, the largest
hash yields a cardinality estimate, and two sketches can be compared up to the lower of their largest hashes.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from echosift.llm.documents import WORD_PATTERN

_MAX_HASH = 2**63 - 1
_HEX_DIGITS = 16


@dataclass(frozen=True)
class BottomK:
    """Builds and compares sketches. Estimates are exact below ``k`` shingles, and otherwise off by about ``k ** -0.5``.

    A shingle is ``shingle_words`` consecutive words, compared without normalization. A shorter text is one shingle, and
    a null, empty or blank one has none. Long texts are processed in chunks of ``shingles_per_part`` shingles, which
    does not affect the result.
    """

    k: int = 128
    shingle_words: int = 5
    shingles_per_part: int = 1024

    def __post_init__(self) -> None:
        if self.k < 2 or min(self.shingle_words, self.shingles_per_part) < 1:
            raise ValueError(
                "A sketch needs at least two hashes, a shingle one word, and a part one shingle."
            )

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of a whole text."""

        def sketch_words(words: Column) -> Column:
            num_shingles = greatest(size(words) - (self.shingle_words - 1), lit(1))

            def hash_shingle(start: Column) -> Column:
                return shiftrightunsigned(
                    xxhash64(concat_ws(" ", F.slice(words, start, self.shingle_words))),
                    1,
                )

            def merge_chunk(acc: Column, chunk_start: Column) -> Column:
                starts = sequence(
                    chunk_start,
                    least(chunk_start + (self.shingles_per_part - 1), num_shingles),
                )
                return self.merge(
                    acc,
                    _filter_hashes_up_to(
                        transform(starts, hash_shingle), self._horizon(acc)
                    ),
                )

            empty = array().cast("array<long>")
            chunk_starts = sequence(lit(1), num_shingles, lit(self.shingles_per_part))
            return when(
                size(words) > 0, aggregate(chunk_starts, empty, merge_chunk)
            ).otherwise(empty)

        return _evaluate_once(
            regexp_extract_all(text.cast("string"), lit(WORD_PATTERN), 0), sketch_words
        )

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingles."""
        return F.slice(sort_array(array_union(left, right)), 1, self.k)

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles with the unbiased estimator of Beyer et al. (2007)."""
        estimate = (self.k - 1) * (2.0**63 / (self._horizon(sketch) + 1.0))
        return when(size(sketch) < self.k, size(sketch).cast("double")).otherwise(
            estimate
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets. Returns 1 if both are empty."""
        threshold = least(self._horizon(left), self._horizon(right))
        sample_size = size(_filter_hashes_up_to(array_union(left, right), threshold))
        return when(left == right, 1.0).otherwise(
            size(array_intersect(left, right)) / sample_size
        )

    def containment(self, part: Column, whole: Column) -> Column:
        """Estimate the fraction of shingles in ``part`` that also occur in ``whole``. Returns 1 if ``part`` is empty.

        Returns null if ``whole`` is so much larger that no hash of ``part`` falls within its sketch's range.
        """
        n_sampled = size(_filter_hashes_up_to(part, self._horizon(whole)))
        return when(size(part) == 0, 1.0).otherwise(
            try_divide(size(array_intersect(part, whole)), n_sampled)
        )

    def _horizon(self, sketch: Column) -> Column:
        """Return the threshold up to which a sketch contains every hash of its text."""
        return coalesce(get(sketch, self.k - 1), lit(_MAX_HASH))


def to_fingerprint(sketch: Column) -> Column:
    """Serialize a sketch as a string with 16 lowercase hexadecimal digits per hash."""
    return lower(
        array_join(
            transform(sketch, lambda value: lpad(F.hex(value), _HEX_DIGITS, "0")), ""
        )
    )


def from_fingerprint(fingerprint: Column) -> Column:
    """Deserialize a sketch written by `to_fingerprint`."""
    hex_hashes = regexp_extract_all(fingerprint, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("long"))


def fingerprint_documents(docs: DataFrame, sketcher: BottomK = BottomK()) -> DataFrame:
    """Return each row's ``doc_id``, the ``fingerprint`` of its whole text, and its estimated ``distinct_shingles``.

    Equal texts get equal fingerprints, so duplicate rows get equal results. Null, empty and blank texts get the empty
    fingerprint. Nothing is shuffled, other columns are ignored, and empty input produces empty output.
    """
    return _summarize_sketches(
        docs.select("doc_id", sketcher.sketch(col("text")).alias("sketch")),
        "doc_id",
        sketcher,
    )


def merge_fingerprints(
    fingerprints: DataFrame, keys: Sequence[str], sketcher: BottomK = BottomK()
) -> DataFrame:
    """Merge fingerprints by ``keys`` and return each group's ``fingerprint`` and ``distinct_shingles``.

    Input rows, such as the chapters of a book or the documents of a source, need only the keys and a ``fingerprint``.
    Null fingerprints contribute nothing, and a null key forms its own group. Each task emits at most ``k`` hashes per
    group, regardless of group size.
    """
    hashes = explode_outer(from_fingerprint(col("fingerprint")))
    rank = row_number().over(
        Window.partitionBy("group").orderBy(asc_nulls_last("hash"))
    )
    merged = (
        fingerprints.select(struct(*keys).alias("group"), hashes.alias("hash"))
        .distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= sketcher.k)
        .groupBy("group")
        .agg(sort_array(collect_list("hash")).alias("sketch"))
    )
    return _summarize_sketches(merged, "group.*", sketcher)


def _summarize_sketches(sketches: DataFrame, key: str, sketcher: BottomK) -> DataFrame:
    sketch = col("sketch")
    return sketches.select(
        key,
        to_fingerprint(sketch).alias("fingerprint"),
        sketcher.distinct_shingles(sketch).alias("distinct_shingles"),
    )


def _filter_hashes_up_to(hashes: Column, threshold: Column) -> Column:
    return _evaluate_once(
        threshold, lambda limit: F.filter(hashes, lambda value: value <= limit)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row instead of once per array element in a lambda."""
    return transform(array(value), func)[0]
