"""Decisions apply to the same rows with a broadcast join, a pre-filtered join or a saturated filter."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from echosift.llm import decisions
from echosift.llm.documents import KEY, key_columns
from echosift.llm.line_dedup import drop_repeated_lines
from echosift.llm.mixing import draw_mixture
from echosift.llm.simhash import drop_near_duplicates
from echosift.session import materialize_as_table
from tests.llm.corpus import edge_case_rows, prose, table, with_clashing_columns

PLANS = {
    "broadcast": {},
    "filter": {"MAX_BROADCAST_BYTES": -1},
    "full filter": {"MAX_BROADCAST_BYTES": -1, "FILTER_WORDS": 1},
}


@pytest.fixture(params=PLANS)
def any_plan(request, monkeypatch):
    for name, value in PLANS[request.param].items():
        monkeypatch.setattr(decisions, name, value)


def count_shuffled_rows(plan) -> int:
    """Count the full document rows written by the shuffles in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    shuffles_text = plan.nodeName() == "Exchange" and "row#" in plan.output().toString()
    rows_written = (
        plan.metrics().apply("shuffleRecordsWritten").value() if shuffles_text else 0
    )
    return rows_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan()


@pytest.mark.parametrize(
    "rows",
    [[], [*edge_case_rows(), *((i % 90, f"text {i % 90}") for i in range(120))]],
    ids=len,
)
def test_select_by_keys_returns_one_row_per_requested_key(spark, any_plan, rows):
    docs = with_clashing_columns(table(spark, rows))
    doc_keys = docs.select(*key_columns(), lit(1).alias("n_rows"))
    requested_keys = (
        doc_keys.select(*KEY)
        .distinct()
        .withColumn("draw", expr("explode(array_repeat(0, int(pmod(id, 4))))"))
    )

    result = decisions.select_by_keys(docs, doc_keys, requested_keys)

    expected = Counter(
        {row: 3 if row.doc_id is None else row.doc_id % 4 for row in docs.collect()}
    )
    assert result.dtypes == docs.dtypes and Counter(result.collect()) == +expected


def test_removes_lines_from_correct_document_when_ids_collide(spark, any_plan):
    affected = [(doc_id, f"{prose(1)}\nend {doc_id}") for doc_id in range(2, 80)]
    unchanged = [*edge_case_rows(), (1, prose(1)), (2, prose(2))]

    result = drop_repeated_lines(
        with_clashing_columns(table(spark, unchanged + affected))
    )

    expected = with_clashing_columns(
        table(spark, unchanged + [(doc_id, f"end {doc_id}") for doc_id, _ in affected])
    )
    assert Counter(result.fillna(0, "n_chars").collect()) == Counter(expected.collect())


@pytest.mark.parametrize(
    "operator", [drop_repeated_lines, drop_near_duplicates, draw_mixture]
)
def test_small_decision_table_avoids_shuffling_text(spark, operator):
    docs = table(
        spark,
        [
            (doc_id, prose(doc_id % 30), "aa", str(min(doc_id % 8, 1)))
            for doc_id in range(40)
        ],
    )

    assert count_shuffled_rows(get_executed_plan(operator(docs))) == 0


def test_non_broadcast_join_shuffles_few_unmatched_documents(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = table(session, [(doc_id, f"text {doc_id}") for doc_id in range(4000)])
    decisions_df = materialize_as_table(
        docs.filter("doc_id < 400").select(*key_columns())
    )
    # Eight ids per filter word, the same load as eight million decisions at the default size.
    monkeypatch.setattr(decisions, "FILTER_WORDS", 50)

    result = decisions.join_decisions(docs, decisions_df, extra_bytes=1 << 20)

    assert (
        400 <= count_shuffled_rows(get_executed_plan(result)) < 650
        and result.count() == 4000
    )
