"""Tests for the built-in corpus queries and the pipeline, run against the stored tables."""

import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

import corpus_pipeline
from echosift.llm import queries
from echosift.session import materialize_as_table
from echosift.sources.tables import read_table, table_path
from tests.compare import assert_same
from tests.llm.corpus import edge_case_rows, prose, table, with_clashing_columns


@pytest.fixture(scope="module")
def documents(spark, typical_dir):
    return read_table(spark, typical_dir, "documents")


@pytest.fixture(scope="module")
def with_copies_dir(spark, typical_dir, tmp_path_factory) -> str:
    """Return a data directory with near-duplicate embeddings and exact duplicate pages added under new IDs."""
    data_dir = str(tmp_path_factory.mktemp("copies"))
    noisy = "transform(embedding, (x, i) -> float(x + 0.035 * sin(vec_id * i)))"
    for name, exprs in {
        "embeddings": ("-vec_id - 1", noisy, "label"),
        "pages": ("-page_id - 1", "url", "html"),
    }.items():
        df = read_table(spark, typical_dir, name)
        df.union(df.sample(0.5, seed=0).selectExpr(*exprs)).write.parquet(
            table_path(data_dir, name)
        )
    return data_dir


@pytest.mark.parametrize(
    "query, statement, name",
    [
        (queries.embedding_dedup, queries.EMBEDDING_DEDUP_SQL, "embeddings"),
        (queries.warc_round_trip, queries.WARC_ROUND_TRIP_SQL, "pages"),
    ],
    ids=["embeddings", "pages"],
)
def test_query_matches_reference_sql(spark, with_copies_dir, query, statement, name):
    conn = duckdb.connect()
    conn.read_parquet(f"{table_path(with_copies_dir, name)}/*.parquet").create_view(
        name
    )

    result = query(spark, with_copies_dir)
    expected = conn.sql(statement)

    assert result.columns == expected.columns and Counter(
        map(tuple, result.collect())
    ) == Counter(expected.fetchall())


@pytest.mark.parametrize(
    "name", ["simhash_dedup", "temperature_mixing", "pii_surrogates", "warc_round_trip"]
)
def test_result_is_unchanged_with_broadcast_disabled(request, spark, monkeypatch, name):
    data_dir = request.getfixturevalue(
        "with_copies_dir" if name == "warc_round_trip" else "small_dir"
    )
    expected = getattr(queries, name)(spark, data_dir).toArrow()

    monkeypatch.setattr("echosift.operators.skew.MAX_BROADCAST_ROWS", -1)

    assert_same(getattr(queries, name)(spark, data_dir), expected)


def test_quality_rules_match_labels(spark, typical_dir):
    labeled_df = queries.quality_rules(spark, typical_dir).join(
        read_table(spark, typical_dir, "labels"), "doc_id"
    )

    pass_rates = dict(
        labeled_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )

    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05


def test_language_id_is_accurate_on_held_out_documents(spark, typical_dir, documents):
    predictions = (
        queries.language_id(spark, typical_dir).join(documents, "doc_id").collect()
    )

    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        >= 0.98
    )


def test_symbol_heavy_texts_have_high_perplexity_within_language(
    spark, typical_dir, documents
):
    scores = (
        queries.lm_scoring(spark, typical_dir)
        .join(documents, "doc_id")
        .where("n_tokens >= 50")
        .toPandas()
    )

    for _, group in scores.groupby("lang"):
        is_junk = group.text.str.count("&&&") >= group.n_tokens / 10
        assert group.pseudo_perplexity[is_junk].min() > group.pseudo_perplexity[
            ~is_junk
        ].quantile(0.8)


def test_replaces_emails_ips_and_phone_numbers_and_preserves_plain_prose(
    spark, typical_dir, documents
):
    before = dict(documents.select("doc_id", "text").collect())
    after = dict(
        queries.pii_surrogates(spark, typical_dir).select("doc_id", "text").collect()
    )

    pattern = r"\S+@[\w.]+|\d+(?:\.\d+){3}|\(\d+\) \d+-\d+"
    old_pii, new_pii = (
        Counter(re.findall(pattern, " ".join(texts.values())))
        for texts in (before, after)
    )
    assert (
        old_pii
        and not old_pii & new_pii
        and sorted(old_pii.values()) == sorted(new_pii.values())
    )
    assert all(
        after[doc_id] == text
        for doc_id, text in before.items()
        if not re.search(r"\d|AKIA", text)
    )


def test_all_stages_apply_and_remaining_documents_are_packed(
    spark, typical_dir, documents
):
    # The stored sources are balanced, so skew one to exercise temperature mixing.
    docs, sizes = (
        documents.withColumn("source", expr("if(doc_id % 2 = 0, 'large', source)")),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == documents.dtypes
        sizes.append(docs.distinct().agg(count("*"), F.sum("n_chars")).first())
        input_count = docs.count()
        docs = materialize_as_table(stage(spark, docs, typical_dir))

    row_counts, char_counts = zip(*sizes)
    assert (
        char_counts[0]
        > char_counts[1]
        > char_counts[2]
        >= char_counts[3]
        > char_counts[4]
    )
    assert (
        docs.select("doc_id").distinct().count()
        == row_counts[-1]
        < input_count
        == docs.where("start = 0").count()
    )
    assert all(chunk.ids_crc32 == zlib.crc32(chunk.ids) for chunk in docs.collect())


@pytest.mark.parametrize(
    "sizes, drawn",
    [
        ([100, 100, 100], [100, 100, 100]),
        ([600, 200, 200], [404, 298, 298]),
        ([900, 50, 50], [600, 200, 200]),
        ([*[50] * 20, 1], [*[50] * 20, 4]),
    ],
    ids=["even", "entropy met", "repetition limit met", "stray"],
)
def test_pipeline_samples_sources_by_weight(spark, sizes, drawn):
    # With one large source and two equal smaller ones, the large source has weight 0.404 at 99% of maximum entropy.
    sources = [str(source) for source, size in enumerate(sizes) for _ in range(size)]
    docs = table(
        spark,
        [(doc_id, "word " * 99, "aa", source) for doc_id, source in enumerate(sources)],
    )

    result = corpus_pipeline.temperature_mixing(spark, docs, "").collect()

    assert Counter(int(row.source) for row in result) == dict(enumerate(drawn))


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("quality_rules", [3, 4, 5, 6, 7, 8, 10, 11]),
        ("line_dedup", [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 11]),
        ("simhash_dedup", [0, 3, 4, 5, 7, 8, 9]),
        ("temperature_mixing", [0, 1, 2, 3, 4, 5, 7, 8, 9, 10, 11]),
    ],
)
def test_stage_keeps_expected_edge_case_rows(spark, stage, kept):
    # An exact duplicate, and one with different line breaks that can only be detected by its fingerprint.
    duplicates = [
        (9010, prose(9004), "aa"),
        (9011, prose(9004).replace(" ", "\n", 1), "aa"),
    ]
    rows = [(*row[:3], None) for row in edge_case_rows() + duplicates]

    result = dict(corpus_pipeline.STAGES)[stage](
        spark, with_clashing_columns(table(spark, rows)), ""
    )

    expected = with_clashing_columns(table(spark, [rows[i] for i in kept]))
    assert Counter(result.fillna(0, "n_chars").collect()) == Counter(expected.collect())


@pytest.mark.parametrize(
    "rows, packed", [([], set()), (edge_case_rows(), {9003})], ids=["none", "odd"]
)
def test_pipeline_handles_empty_and_edge_case_tables(spark, tmp_path, rows, packed):
    with_clashing_columns(table(spark, rows)).write.parquet(
        table_path(tmp_path, "documents")
    )

    ids = {
        chunk.doc_id for chunk in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }

    assert packed <= ids <= {row[0] for row in rows[3:-1]}


def test_cli_writes_padded_sequences(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "get_session", lambda: spark)

    corpus_pipeline.main([small_dir, str(tmp_path / "packed"), "--sequences"])

    sequences = spark.read.parquet(str(tmp_path / "packed")).collect()
    assert all(len(sequence.ids) == 4 * sequence.window for sequence in sequences)
    assert sum(sum(sequence.lengths) for sequence in sequences) > 0.95 * sum(
        sequence.window for sequence in sequences
    )
