"""Split CSV text of any size into numbered records without reading a whole file in one task.

A task that starts mid-file knows neither its line offset nor whether it starts inside a quoted field. Lines are
therefore counted per block first, for both quote states. Running sums over the small set of block totals then
determine each block's actual starting quote state and offsets.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    replace,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    substr,
    when,
    xxhash64,
)

from echosift.operators.skew import group_join
from echosift.session import materialize_as_table

LINES_PER_BLOCK = 50_000
MAX_RECORD_BYTES = 16 << 20
HEADER_INDEX = -1

_BLOCK = ["upload_id", "split", "block"]
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_RECORD = rf"\A(?:{_FIELD},)*+{_FIELD}\r?\z"


def upload_id(path: Column) -> Column:
    """Derive a non-negative upload ID by hashing the file path."""
    return shiftrightunsigned(xxhash64(path), 1).alias("upload_id")


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some tools add."""
    return when(text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2))).otherwise(
        text
    )


def read_file_lines(spark: SparkSession, path: str, name_pattern: str) -> DataFrame:
    """Read the matching files at ``path`` as lines. Each file ``split`` is read by one task, in ``place`` order."""
    return spark.read.text(path, lineSep="\n", pathGlobFilter=name_pattern).select(
        upload_id(col("_metadata.file_path")),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        make_valid_utf8("value").alias("line"),
    )


def split_body_lines(df: DataFrame) -> DataFrame:
    """Split the file contents in the ``body`` column into lines, returning the same columns as `read_file_lines`."""
    # One trailing CR is stripped from each line later. On an unterminated last line it is data, so append another.
    text = concat(strip_byte_order_mark(col("body")), lit("\r"))
    return df.select(
        "upload_id",
        lit(0).alias("split"),
        posexplode(split(text, "\n")).alias("place", "line"),
    )


def assemble_records(lines: DataFrame, multi_line: bool = False) -> DataFrame:
    """Return each upload's records with ``row_index``, starting ``line_number`` and ``text`` without the line ending.

    Empty lines are skipped, and the first record has index `HEADER_INDEX`. With ``multi_line``, quoted fields may
    contain line breaks. If that yields a record that is malformed, unterminated or over `MAX_RECORD_BYTES`, the file is
    assumed to have an unbalanced quote and is parsed line by line, so later records are not merged into one field.
    """
    counts_df = materialize_as_table(_add_block_counts(lines, multi_line))
    numbered_df = _add_line_positions(
        counts_df, materialize_as_table(_compute_block_offsets(counts_df))
    )
    if multi_line:
        records_df = _merge_record_lines(numbered_df)
    else:
        records_df = numbered_df.filter("is_filled").select(
            "upload_id", "filled_line", "line_number", "line"
        )
    _, record_number, line_number, text = map(col, records_df.columns)
    stripped_text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    row_index = (record_number - 1 + HEADER_INDEX).alias("row_index")
    return records_df.select(
        "upload_id", row_index, line_number, stripped_text.alias("text")
    )


def _is_well_formed(starts_quoted: Column, ends_quoted: Column) -> Column:
    prefix, suffix = (
        when(is_quoted, '"').otherwise("") for is_quoted in (starts_quoted, ends_quoted)
    )
    return concat(prefix, "line", suffix).rlike(_RECORD)


def _toggles_quote_state() -> Column:
    """Return whether a line opens or closes a multi-line quoted field. A quote in mid-field does neither."""
    quote_count = octet_length("line") - octet_length(replace("line", lit('"')))
    quoted, unquoted = lit(True), lit(False)
    return (quote_count % 2 == 1) & (
        _is_well_formed(unquoted, quoted) | _is_well_formed(quoted, unquoted)
    )


def _add_block_counts(lines: DataFrame, multi_line: bool) -> DataFrame:
    """Add per-block running counts of lines, and of record starts for a block beginning outside or inside quotes."""
    running_window = (
        Window.partitionBy(*_BLOCK)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_non_empty = col("is_filled")
    quote_toggle = col("flips")
    is_toggled = col("is_flipped")
    line_columns = {
        "block": expr(f"place div {LINES_PER_BLOCK}"),
        "is_filled": ~col("line").isin("", "\r"),
        "flips": _toggles_quote_state().cast("int") if multi_line else lit(0),
    }
    running_counts = {
        "lines": count("*").over(running_window),
        "begun_if_outside": count_if(is_non_empty & ~is_toggled).over(running_window),
        "begun_if_inside": count_if(is_non_empty & is_toggled).over(running_window),
    }
    flagged_df = lines.withColumns(line_columns).withColumn(
        "is_flipped", (F.sum(quote_toggle).over(running_window) - quote_toggle) % 2 == 1
    )
    return flagged_df.withColumns(running_counts).drop("place")


def _compute_block_offsets(counts_df: DataFrame) -> DataFrame:
    """Compute the starting quote state and line and record offsets of every block except the first in each file."""
    preceding_window = (
        Window.partitionBy("upload_id")
        .orderBy("split", "block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals_df = counts_df.groupBy(*_BLOCK).agg(
        F.sum("flips").alias("flips"),
        *(
            F.max(name).alias(name)
            for name in ("lines", "begun_if_outside", "begun_if_inside")
        ),
    )
    offsets_df = totals_df.withColumn(
        "starts_inside", F.sum("flips").over(preceding_window) % 2 == 1
    ).select(
        *_BLOCK,
        "starts_inside",
        F.sum("lines").over(preceding_window).alias("lines_before"),
        F.sum(_non_empty_line_count()).over(preceding_window).alias("filled_before"),
        F.sum(_record_start_count()).over(preceding_window).alias("records_before"),
    )
    return offsets_df.filter(col("lines_before").isNotNull())


def _non_empty_line_count() -> Column:
    return col("begun_if_outside") + col("begun_if_inside")


def _record_start_count() -> Column:
    return when(col("starts_inside"), col("begun_if_inside")).otherwise(
        col("begun_if_outside")
    )


def _add_line_positions(counts_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Number the lines of each file from 1 and flag whether each line starts and ends inside quotes."""
    starts_quoted = col("starts_inside") != col("is_flipped")
    joined_df = group_join(counts_df, offsets_df, _BLOCK).fillna(0).fillna(False)
    return joined_df.select(
        "upload_id",
        "line",
        "is_filled",
        (col("lines_before") + col("lines")).alias("line_number"),
        (col("filled_before") + _non_empty_line_count()).alias("filled_line"),
        (col("records_before") + _record_start_count()).alias("record"),
        starts_quoted.alias("starts_quoted"),
        (starts_quoted != (col("flips") == 1)).alias("ends_quoted"),
    )


def _merge_record_lines(numbered_df: DataFrame) -> DataFrame:
    """Return each record's upload ID, number, starting line and text. Only multi-line records are shuffled."""
    starts_quoted = col("starts_quoted")
    ends_quoted = col("ends_quoted")
    is_valid = (
        bool_and(_is_well_formed(starts_quoted, ends_quoted))
        & ~bool_and(ends_quoted)
        & (F.sum(octet_length("line") + 1) <= MAX_RECORD_BYTES)
    )
    validity_df = (
        numbered_df.filter(starts_quoted | ends_quoted)
        .groupBy("upload_id", "record")
        .agg(is_valid.alias("is_sound"))
    )
    fallback_uploads_df = (
        validity_df.filter("NOT is_sound")
        .select("upload_id", lit(True).alias("by_line"))
        .distinct()
    )
    lines = group_join(
        numbered_df, materialize_as_table(fallback_uploads_df), ["upload_id"]
    )

    is_fragment = col("by_line").isNull() & (starts_quoted | ends_quoted)
    record_number = (
        when(col("by_line"), col("filled_line"))
        .otherwise(col("record"))
        .alias("record")
    )
    single_line_df = lines.filter(~is_fragment & col("is_filled")).select(
        "upload_id", record_number, "line_number", "line"
    )
    text = array_join(
        sort_array(collect_list(struct("line_number", "line")))["line"], "\n"
    )
    return single_line_df.union(
        lines.filter(is_fragment)
        .groupBy("upload_id", "record")
        .agg(F.min("line_number"), text)
    )
