"""Preprocess raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and preserves its input
columns, except for the last stage, which returns sequence chunks. All stages process texts without truncation, accept
arbitrary extra columns, and return an empty DataFrame for empty input.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from echosift.llm.line_dedup import drop_repeated_lines
from echosift.llm.mixing import MixTarget, draw_mixture
from echosift.llm.packing import assemble_sequences
from echosift.llm.quality import drop_low_quality
from echosift.llm.queries import pack_with_checksums
from echosift.llm.simhash import drop_near_duplicates
from echosift.session import get_session, materialize_steps
from echosift.sources.tables import read_table

MIXTURE = MixTarget(entropy=0.99, max_epochs=4.0, budget=1.0)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are too repetitive, or match no language in the corpus.

    Null and empty texts are dropped. A null language is inferred, and duplicate rows are all kept or all dropped.
    """
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents that become empty.

    Documents are ordered by ascending ID, nulls last. Null, empty and duplicate rows pass through.
    """
    return drop_repeated_lines(docs)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates.

    Null and empty texts form one cluster, null IDs sort last, and at most one copy of a duplicate row is kept.
    """
    return drop_near_duplicates(docs)


def temperature_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target token shares, downsampling large ones and upsampling small ones up to 4x.

    A balanced corpus is kept in full. A document appears once each time it is sampled. Null is treated as its own
    source, a null or empty text counts as one token, and duplicate rows count as one document.
    """
    return draw_mixture(docs, MIXTURE)


def tiered_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most 4,096 tokens.

    Every row is packed. A null or empty text yields only the EOS token, and a long text is split across sequences.
    ``copy`` distinguishes repeated samples of the same document.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("temperature_mixing", temperature_mixing),
    ("tiered_packing", tiered_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing results between stages as Parquet in shared storage."""
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return materialize_steps(read_table(spark, sf_dir, "documents"), steps)


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write either the packed chunks or the assembled sequences."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    parser.add_argument(
        "--sequences",
        action="store_true",
        help="write a row per padded sequence, not per piece",
    )
    arguments = parser.parse_args(argv)
    packed_df = run(get_session(), arguments.data_dir)
    (assemble_sequences(packed_df) if arguments.sequences else packed_df).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
