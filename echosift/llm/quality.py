"""Filter out documents whose character or word distribution does not match any language.

Each document has two histograms: one over character classes, and one over a language's most common words plus a bin for
all other words. Both are compared by Jensen-Shannon distance with the nearest language, the one whose common words the
document uses most. Small samples are noisy, so short texts get a higher threshold and very short ones skip the check.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    nullif,
    row_number,
    sort_array,
    struct,
    trim,
    when,
)

from echosift.llm.batches import (
    apply_text_udf,
    sanitized_text,
    to_struct_array,
    sum_counts,
)
from echosift.llm.floods import (
    DuplicateClusters,
    find_duplicate_clusters,
    get_cluster_sizes,
)
from echosift.llm.model_files import load_model, save_model
from echosift.llm.text import (
    CHARACTER_CLASSES,
    CLASS_CODES,
    Words,
    character_classes,
    code_points,
)

SYMBOLS = b"#*$%&|<>"
UNDECLARED = "und"
COMMON_WORDS = 24
PRIOR_DOCUMENTS = 20
MAX_LANGUAGES = 1000

_MODEL_KIND = "language_references"
_SHARE_STEPS = 250
# Fixed-point weight of one document. Integer weights make sums independent of the order of addition.
_FULL_WEIGHT = 1 << 16
_WORDS = "words"
# Sentinel bin for the total word count. Words are never empty, so it cannot collide with one.
_ALL_WORDS = ""
# Character classes whose proportions depend on the script. The others are roughly constant across scripts.
_WRITING_CLASS_CODES = [
    CLASS_CODES[name] for name in ("lower", "upper", "uncased", "mark", "space")
]
_ASSESSMENT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, nearest_lang string, class_distance double, word_distance double"""


@dataclass(frozen=True)
class QualityRules:
    """Base length and repetition thresholds, plus the maximum distance and minimum text length for each histogram.

    ``odd_chars`` is a per-text allowance for characters that are rare in the language, e.g. in an address or numbers.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.16
    min_judged_chars: int = 200
    odd_chars: int = 80
    max_word_distance: float = 0.22
    min_judged_words: int = 50


class LanguageReference(NamedTuple):
    """Reference distributions for one language. The last entry of ``word_shares`` covers all non-common words.

    ``trust``, from 0 to 1, is the weight given to the language's own documents rather than the global prior.
    """

    class_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray
    trust: float = 1.0


References = Mapping[str, LanguageReference]


def assess_quality(
    docs: DataFrame,
    references: References | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``doc_id``, full-text counts, both distances and a ``kept`` flag for each row.

    The counts are ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words in a repeated trigram). ``base_failed`` marks texts
    that are too short or too repetitive. All other texts are kept unless a distance exceeds its threshold.

    By default, ``references`` are fitted on ``docs``. Every document with at least one word is compared with the
    nearest language, which may differ from its ``lang``; languages other than the declared one are weighted by their
    ``trust``. Ties prefer the declared language, then alphabetical order. Null and empty texts have no words and fail.
    Duplicate rows get identical results. Other columns are ignored, and empty input gives empty output.
    """
    return docs.select(
        "doc_id", _assessment_column(docs, references, rules).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame,
    references: References | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all their columns and without shuffling them."""
    return docs.where(_assessment_column(docs, references, rules)["kept"])


def fit_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    num_common_words: int = COMMON_WORDS,
    prior_documents: float = PRIOR_DOCUMENTS,
) -> dict[str, LanguageReference]:
    """Fit a reference for each ``lang`` on all its documents that satisfy the base rules, in two passes.

    Class shares are medians across documents, so they are robust to outliers. Each large cluster of exact or near
    duplicates is weighted as one document, so it cannot dominate a language. Each reference is smoothed towards the
    global mean, weighted as ``prior_documents`` extra documents, so a small sample is not just compared with itself.
    ``lang`` is trimmed and lowercased, and null or empty values become `UNDECLARED`. Raises ``ValueError`` if there are
    more than `MAX_LANGUAGES` languages.
    """
    texts = docs.select(sanitized_text(), _declared_language(docs))
    count_fn = partial(
        _count_bins, floods=find_duplicate_clusters(texts, MAX_LANGUAGES), rules=rules
    )
    counts = sum_counts(texts, count_fn, ["lang", "histogram", "bin"])
    # Only word bins are truncated by rank. The limit also applies before the shuffle, so no task gets a full vocabulary.
    rank_window = Window.partitionBy(
        "lang", "histogram", when(col("histogram") != _WORDS, col("bin"))
    )
    rank = row_number().over(rank_window.orderBy(desc("count"), "bin"))
    bins = counts.withColumn("rank", rank).where(col("rank") <= num_common_words + 1)
    ranked = sort_array(collect_list(struct("rank", "histogram", "bin", "count")))
    languages = bins.groupBy("lang").agg(ranked.alias("bins")).take(MAX_LANGUAGES + 1)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages.")
    fitted = {
        language.lang: _build_reference(language.bins, num_common_words)
        for language in sorted(languages)
    }
    return {
        lang: _shrink_to_global_mean(
            reference, n_docs / (n_docs + prior_documents), list(fitted.values())
        )
        for lang, (reference, n_docs) in fitted.items()
    }


def save_references(spark: SparkSession, references: References, path: str) -> None:
    """Save references to the directory ``path``, so other corpora can be compared with the training corpus."""
    serialized = {
        lang: [class_shares.tolist(), common_words, word_shares.tolist(), trust]
        for lang, (class_shares, common_words, word_shares, trust) in references.items()
    }
    save_model(spark, path, _MODEL_KIND, serialized)


def load_references(spark: SparkSession, path: str) -> dict[str, LanguageReference]:
    """Load the references written by `save_references` from the directory ``path``."""
    return {
        lang: LanguageReference(
            np.array(class_shares), common_words, np.array(word_shares), trust
        )
        for lang, (class_shares, common_words, word_shares, trust) in load_model(
            spark, path, _MODEL_KIND
        ).items()
    }


def jensen_shannon(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) between each row of ``counts`` and the distribution ``shares``."""

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    observed = counts / counts.sum(axis=1, keepdims=True).clip(1)
    return np.sqrt(
        (
            entropy((observed + shares) / 2) - (entropy(observed) + entropy(shares)) / 2
        ).clip(0, 1)
    )


def _declared_language(docs: DataFrame) -> Column:
    lang = (
        F.lower(trim(col("lang").cast("string"))) if "lang" in docs.columns else lit("")
    )
    return coalesce(nullif(lang, lit("")), lit(UNDECLARED)).alias("lang")


def _assessment_column(
    docs: DataFrame, references: References | None, rules: QualityRules
) -> Column:
    references = fit_references(docs, rules) if references is None else references
    assess_fn = partial(
        _assess_texts, references=dict(sorted(references.items())), rules=rules
    )
    return apply_text_udf(
        assess_fn, _ASSESSMENT_SCHEMA, sanitized_text(), _declared_language(docs)
    )


def _apply_base_rules(
    words: Words, texts: int, rules: QualityRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's word count, its count of words in repeated trigrams, and whether either violates a rule."""

    def factorize(values: np.ndarray) -> np.ndarray:
        return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)

    vocab_size = len(words.spellings)
    starts = np.flatnonzero(words.rows[:-2] == words.rows[2:])
    bigrams = factorize(
        (words.rows[starts] * vocab_size + words.codes[starts]) * vocab_size
        + words.codes[starts + 1]
    )
    is_repeated = np.bincount(bigrams)[bigrams] > 1
    starts = starts[is_repeated]
    trigrams = factorize(bigrams[is_repeated] * vocab_size + words.codes[starts + 2])
    repeat_mask = np.zeros(len(words.rows), bool)
    repeat_mask[starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)] = True
    n_words = np.bincount(words.rows, minlength=texts)
    n_repeats = np.bincount(words.rows[repeat_mask], minlength=texts)
    return (
        n_words,
        n_repeats,
        (n_words < rules.min_words)
        | (100 * n_repeats > rules.max_repeat_percent * n_words),
    )


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    classes = (character_classes(code_points(text)) for text in texts.to_pylist())
    counts = [np.bincount(codes, minlength=len(CHARACTER_CLASSES)) for codes in classes]
    return np.reshape(counts, (-1, len(CHARACTER_CLASSES)))


def _count_common_words(
    words: Words, n_words: np.ndarray, common_words: list[str]
) -> np.ndarray:
    bins = (
        pc.index_in(words.spellings, pa.array(common_words, pa.string()))
        .fill_null(len(common_words))
        .to_numpy()
    )
    n_bins = len(common_words) + 1
    return np.bincount(
        words.rows * n_bins + bins[words.codes], minlength=len(n_words) * n_bins
    ).reshape(-1, n_bins)


def _count_bins(
    batch: pa.RecordBatch, floods: DuplicateClusters, rules: QualityRules
) -> pa.Table:
    def build_table(
        lang: str, histogram: str, bins: pa.Array, counts: np.ndarray
    ) -> pa.Table:
        key_cols = {
            "lang": pa.repeat(lang, len(bins)),
            "histogram": pa.repeat(histogram, len(bins)),
        }
        return pa.table(
            key_cols | {"bin": bins.cast(pa.string()), "count": counts.astype(np.int64)}
        ).filter(counts > 0)

    words = Words.of(batch["text"])
    passed = ~_apply_base_rules(words, len(batch), rules)[2]
    weights = passed * (
        _FULL_WEIGHT // get_cluster_sizes(words, batch["lang"].to_pylist(), floods)
    )
    class_counts = _count_character_classes(batch["text"])
    share_bins = np.rint(
        _SHARE_STEPS * class_counts / class_counts.sum(axis=1, keepdims=True).clip(1)
    ).astype(np.int64)
    langs = batch["lang"].dictionary_encode()
    tables = []
    for code, lang in enumerate(langs.dictionary.to_pylist()):
        lang_weights = weights * (langs.indices.to_numpy() == code)
        counts = np.bincount(
            words.codes, lang_weights[words.rows], len(words.spellings)
        )
        tables.append(build_table(lang, _WORDS, words.spellings, counts))
        tables.append(
            build_table(lang, _WORDS, pa.array([_ALL_WORDS]), counts.sum(keepdims=True))
        )
        for class_name, column in zip(CHARACTER_CLASSES, share_bins.T):
            counts = np.bincount(column, lang_weights)
            tables.append(
                build_table(lang, class_name, pa.array(np.arange(len(counts))), counts)
            )
    return pa.concat_tables(tables)


def _build_reference(
    bins: list[tuple[int, str, str, int]], num_common_words: int
) -> tuple[LanguageReference, float]:
    """Return a language's unsmoothed reference and its weighted document count."""
    histograms = defaultdict(dict)
    for _, histogram, bin_name, count in bins:
        histograms[histogram][bin_name] = count
    medians = [
        np.quantile(
            list(map(int, bin_counts)),
            0.5,
            weights=list(bin_counts.values()),
            method="inverted_cdf",
        )
        for bin_counts in (histograms[class_name] for class_name in CHARACTER_CLASSES)
    ]
    total = histograms[_WORDS].pop(_ALL_WORDS)
    common_words = list(histograms[_WORDS])[:num_common_words]
    counts = [histograms[_WORDS][word] for word in common_words]
    word_shares = np.divide([*counts, total - sum(counts)], total)
    n_docs = sum(histograms["space"].values()) / _FULL_WEIGHT
    return (
        LanguageReference(
            np.divide(medians, max(sum(medians), 1)), common_words, word_shares
        ),
        n_docs,
    )


def _shrink_to_global_mean(
    unsmoothed: LanguageReference,
    trust: float,
    languages: list[tuple[LanguageReference, float]],
) -> LanguageReference:
    """Interpolate a reference with the document-weighted global mean. Common words are aligned by frequency rank."""
    references, doc_counts = zip(*languages)
    class_shares = np.array([reference.class_shares for reference in references])
    class_prior = np.average(class_shares, axis=0, weights=doc_counts)
    same_casing_weights = np.multiply(
        doc_counts,
        [_has_case(reference) == _has_case(unsmoothed) for reference in references],
    )
    if (
        script_totals := same_casing_weights @ class_shares[:, _WRITING_CLASS_CODES]
    ).any():
        class_prior[_WRITING_CLASS_CODES] = (
            script_totals
            / script_totals.sum()
            * class_prior[_WRITING_CLASS_CODES].sum()
        )
    n_ranks = len(unsmoothed.common_words)
    shares_by_rank = [
        np.pad(reference.word_shares[:-1], (0, n_ranks))[:n_ranks]
        for reference in references
    ]
    word_prior = np.average(shares_by_rank, axis=0, weights=doc_counts)
    return LanguageReference(
        trust * unsmoothed.class_shares + (1 - trust) * class_prior,
        unsmoothed.common_words,
        trust * unsmoothed.word_shares
        + (1 - trust) * np.append(word_prior, max(1 - word_prior.sum(), 0)),
        trust,
    )


def _has_case(reference: LanguageReference) -> bool:
    lower, upper, uncased, *_ = reference.class_shares[_WRITING_CLASS_CODES]
    return lower + upper >= uncased


def _exceeds_distance_limit(
    distances: np.ndarray,
    limit: float,
    n_bins: np.ndarray | int,
    n_samples: np.ndarray,
    allowed_outliers: int,
) -> np.ndarray:
    # Sampling noise adds about (n_bins - 1) / (8 * ln(2) * n_samples) to the squared distance; allow twice that.
    # Each sample in a bin with zero reference probability adds about 1 / (2 * n_samples).
    return distances**2 > limit**2 + (
        (n_bins - 1) / (4 * np.log(2)) + allowed_outliers / 2
    ) / n_samples.clip(1)


def _assess_texts(
    texts: pa.Array, langs: pa.Array, references: References, rules: QualityRules
) -> pa.StructArray:
    words = Words.of(texts)
    n_words, n_repeats, base_failed = _apply_base_rules(words, len(texts), rules)
    class_counts = _count_character_classes(texts)
    n_chars = class_counts.sum(axis=1)
    declared_langs = langs.to_numpy(zero_copy_only=False)
    nearest_lang = np.full(len(texts), None)
    word_bins = np.zeros(len(texts))
    best_score = np.full(len(texts), -1.0)
    class_distance, word_distance = np.full((2, len(texts)), np.nan)
    for lang, reference in references.items():
        counts = _count_common_words(words, n_words, reference.common_words)
        hits = counts[:, :-1].sum(axis=1)
        score = np.where(
            (declared_langs == lang) & (lang != UNDECLARED),
            hits + 0.5,
            hits * reference.trust,
        )
        is_better = (n_words > 0) & (score > best_score)
        nearest_lang[is_better], word_bins[is_better], best_score[is_better] = (
            lang,
            counts.shape[1],
            score[is_better],
        )
        word_distance[is_better] = jensen_shannon(
            counts[is_better], reference.word_shares
        )
        class_distance[is_better] = jensen_shannon(
            class_counts[is_better], reference.class_shares
        )
    exceeds_class_limit = _exceeds_distance_limit(
        class_distance,
        rules.max_class_distance,
        len(CHARACTER_CLASSES),
        n_chars,
        rules.odd_chars,
    )
    exceeds_word_limit = _exceeds_distance_limit(
        word_distance, rules.max_word_distance, word_bins, n_words, 0
    )
    diverges = exceeds_class_limit & (
        n_chars >= rules.min_judged_chars
    ) | exceeds_word_limit & (n_words >= rules.min_judged_words)
    encoded = texts.cast(pa.large_binary()).to_pylist()
    word_chars = np.bincount(
        words.rows, pc.utf8_length(words.spellings).to_numpy()[words.codes], len(texts)
    )
    return to_struct_array(
        n_words=n_words,
        word_chars=word_chars.astype(np.int64),
        n_symbols=np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded]
        ),
        n_dup_lines=np.array([_count_duplicate_lines(text) for text in encoded]),
        n_repeat_words=n_repeats,
        base_failed=base_failed,
        kept=~base_failed & ~diverges,
        nearest_lang=pa.array(nearest_lang, pa.string()),
        class_distance=pa.array(class_distance, from_pandas=True),
        word_distance=pa.array(word_distance, from_pandas=True),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
