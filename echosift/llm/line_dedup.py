"""Deduplicate runs of lines across the corpus using winnowing. No Python code runs on the executors.

A *window* is the shortest run starting at a given line that meets the length threshold. Winnowing (Schleimer, Wilkerson
and Aiken, 2003) selects the minimum line hash of every window as a fingerprint, so two copies of a qualifying run are
guaranteed to share one. Only fingerprints are compared across the corpus. Each occurrence of a repeated fingerprint is
extended left and right, and occurrences that are equal over a full window match. Overlapping matches form longer runs.
Each occurrence is joined only to its earliest match, so even a line in a third of all documents causes no quadratic
join explosion.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from echosift.llm.decisions import join_decisions
from echosift.llm.documents import KEY, key_columns, unpack_with_text
from echosift.operators.skew import lookup_join
from echosift.session import materialize_as_table

MIN_LINES = 3
MIN_CHARS = 200

_WHITESPACE = " \t\v\f\r"
_LINE_NUMBER_BYTES = 4


def dedup_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_removed_lines`` and zero-based ``removed_lines``.

    A run of lines is removed if it has at least ``min_lines`` lines or ``min_chars`` characters, and a copy of it starts
    earlier in the same document or in one with a smaller id. Lines are trimmed and compared by 64-bit hash. Blank lines
    are ignored when matching and are preserved.

    Null and empty texts are unchanged, and a text with all its lines removed becomes empty. Runtime is linear in text
    length. Rows with the same id and text are treated as one document and get the same result; other ties on id are
    broken by a digest of the text, and null ids sort last. Other columns are ignored, and empty input produces empty
    output.
    """
    removed = coalesce("removed", array())
    return _remove_duplicate_lines(docs, min_lines, min_chars).select(
        "row.doc_id",
        "text",
        size(removed).cast("long").alias("n_removed_lines"),
        removed.alias("removed_lines"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Deduplicate as in `dedup_lines`, keeping all columns and dropping documents that lose every non-blank line."""
    return unpack_with_text(
        _remove_duplicate_lines(docs, min_lines, min_chars).filter(
            "removed IS NULL OR size(removed) < filled_lines"
        )
    )


def _remove_duplicate_lines(
    docs: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    if min_lines < 1 or min_chars < 1:
        raise ValueError("A run needs at least one line and one character.")
    # SQL predicate: whether the ``width`` lines beginning at ``start`` meet the length threshold.
    meets_threshold = f"""width = {min_lines}
        OR aggregate(slice(lines, start + 1, width), 0L, (chars, next) -> chars + next.chars) >= {min_chars}"""
    lines = materialize_as_table(
        docs.select(*key_columns(), _non_blank_lines().alias("lines")).withColumn(
            "anchors", _winnow(meets_threshold, min_lines)
        )
    )
    runs = materialize_as_table(
        _expand_to_candidate_runs(
            lines.join(_find_repeated_fingerprints(lines), KEY),
            meets_threshold,
            min_lines,
        )
    )
    retained_indices = "array_except(sequence(0, size(lines) - 1), removed)"
    # The one-element array binds the split text to a variable; otherwise it would be split again for every line.
    retained_lines = expr(
        rf"transform(array(split(row.text, '\n')), lines -> transform({retained_indices}, n -> lines[n]))[0]"
    )
    text = when(col("removed").isNull(), col("row.text")).otherwise(
        array_join(retained_lines, "\n")
    )
    duplicates = materialize_as_table(_find_duplicate_lines(runs))
    return join_decisions(
        docs, duplicates, _LINE_NUMBER_BYTES * size("removed").cast("long")
    ).withColumn("text", text)


def _non_blank_lines() -> Column:
    def to_line_struct(line: Column, number: Column) -> Column:
        trimmed = btrim(line, lit(_WHITESPACE))
        return struct(
            number.alias("number"),
            xxhash64(trimmed).alias("hash"),
            length(trimmed).alias("chars"),
        )

    return F.filter(
        transform(split("text", "\n"), to_line_struct), lambda line: line.chars > 0
    )


def _winnow(meets_threshold: str, min_lines: int) -> Column:
    """Return the distinct positions of each window's minimum hash, taking the leftmost on ties."""
    width = f"array_min(filter(sequence(1, least({min_lines}, size(lines) - start)), width -> {meets_threshold}))"
    window = f"transform(slice(lines, start + 1, {width}), (line, i) -> struct(line.hash AS hash, start + i AS place))"
    return expr(
        f"array_compact(array_distinct(transform(lines, (first, start) -> array_min({window}).place)))"
    )


def _find_repeated_fingerprints(lines: DataFrame) -> DataFrame:
    """Return, per document, the positions of fingerprints that were selected more than once in the corpus."""
    fingerprints = lines.selectExpr(
        *KEY,
        "inline(transform(anchors, i -> struct(i AS place, lines[i].hash AS hash)))",
    )
    repeated_hashes = materialize_as_table(
        fingerprints.groupBy("hash").count().filter("count > 1")
    )
    matched = lookup_join(fingerprints, repeated_hashes, "hash", "left_semi")
    return matched.groupBy(*KEY).agg(collect_set("place").alias("recurring"))


def _expand_to_candidate_runs(
    lines: DataFrame, meets_threshold: str, min_lines: int
) -> DataFrame:
    """Return one row per qualifying run of up to ``min_lines`` lines that contains a repeated fingerprint."""
    widths = f"filter(sequence(place - start + 1, least({min_lines}, size(lines) - start)), width -> {meets_threshold})"
    starts = f"sequence(greatest(place - {min_lines - 1}, 0), place)"
    # Pack start and width into one bigint, because array_distinct runs in linear time only on primitive types.
    spans = f"flatten(transform({starts}, start -> transform({widths}, width -> shiftleft(bigint(start), 32) + width)))"
    runs = f"""transform(array_distinct(flatten(transform(recurring, place -> {spans}))),
        span -> slice(lines, int(shiftright(span, 32)) + 1, int(span & 4294967295)))"""
    return (
        lines.select(
            *KEY, size("lines").alias("filled_lines"), expr(runs).alias("runs")
        )
        .select(*KEY, "filled_lines", explode_outer("runs").alias("run"))
        .select(
            *KEY,
            "filled_lines",
            xxhash64("run.hash").alias("hash"),
            col("run.number").alias("numbers"),
        )
    )


def _find_duplicate_lines(runs: DataFrame) -> DataFrame:
    """Return, per document, the line numbers of runs that have an earlier occurrence."""
    position = struct(*KEY, col("numbers")[0].alias("number"))
    first_occurrences = materialize_as_table(
        runs.groupBy("hash")
        .agg(F.min(position).alias("earliest"), count("*").alias("count"))
        .filter("count > 1")
    )
    duplicate_runs = lookup_join(runs, first_occurrences, "hash", "inner").filter(
        position > col("earliest")
    )
    line_numbers = duplicate_runs.select(
        *KEY, "filled_lines", explode("numbers").alias("number")
    )
    return line_numbers.groupBy(*KEY).agg(
        F.max("filled_lines").alias("filled_lines"),
        sort_array(collect_set("number")).alias("removed"),
    )
