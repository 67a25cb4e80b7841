import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from echosift.llm import lexical_search, queries
from echosift.llm.lexical_search import LexicalIndex, search_documents
from echosift.llm.nra import PostingLists, top_documents
from tests.compare import assert_same, run_sql
from tests.llm.corpus import frame, edge_case_rows, prose, table, with_clashing_columns

DOCS = [
    *((seed, prose(seed % 70, 5 + seed % 70)) for seed in range(200, 0, -1)),
    *edge_case_rows(),
    (500, "Ünï_CODE x-9"),
]
ITEMS = [
    *((seed, prose(seed, 12)) for seed in range(8)),
    (7, "THE The the"),
    (20, "Ünï ünï code 9 ÀΣ 漢字"),
    (21, prose(9007)),
    (22, None),
    (23, "?! unheard"),
    (None, edge_case_rows()[3][1]),
]


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(docs: list[tuple], items: list[tuple], k: int) -> Counter:
    doc_terms = [
        (row[0], Counter(tokenize(row[1]))) for row in docs if tokenize(row[1])
    ]
    doc_freq = Counter(term for _, tf in doc_terms for term in tf)
    terms_by_query = defaultdict(set)
    n = len(doc_terms)
    total_tokens = sum(tf.total() for _, tf in doc_terms)
    ranked = Counter()
    for item_id, text in items:
        terms_by_query[item_id].update(tokenize(text))

    def score(tf: Counter, query_terms: set) -> int:
        norm = 50 + 50 * tf.total() * n // total_tokens
        weights = {
            term: math.floor(1000 * math.log((2 * n + 2) / (2 * doc_freq[term] + 1)))
            for term in query_terms & {*tf}
        }
        return sum(
            weight * (10**9 * tf[term] // (1000 * tf[term] + 20 * norm))
            for term, weight in weights.items()
        )

    for item_id, query_terms in terms_by_query.items():
        scores = [(doc_id, score(tf, query_terms)) for doc_id, tf in doc_terms]
        top_k = sorted(scores, key=lambda pair: (-pair[1], pair[0] is None, pair[0]))[
            :k
        ]
        ranked.update(
            (item_id, rank, *pair) for rank, pair in enumerate(top_k, 1) if pair[1] > 0
        )
    return ranked


def make_queries_df(spark, items: list[tuple]):
    return with_clashing_columns(frame(spark, items, "item_id long, text string"))


def to_posting_lists(weighted_terms: list[tuple[int, dict[int, int]]]) -> PostingLists:
    postings = [
        pair
        for _, impacts in weighted_terms
        for pair in sorted(impacts.items(), key=lambda pair: -pair[1])
    ]
    lengths, weights = np.array(
        [(len(impacts), weight) for weight, impacts in weighted_terms]
    ).T
    return PostingLists(
        *np.array(postings).T, lengths.cumsum() - lengths, lengths.cumsum(), weights
    )


IMPACTS = st.dictionaries(st.integers(0, 29), st.integers(0, 4), min_size=1)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), IMPACTS), min_size=1, max_size=6),
    st.integers(1, 6),
)
def test_top_k_documents_ties_and_scores_match_exhaustive_scoring(weighted_terms, k):
    scores = [
        sum(weight * impacts.get(doc, 0) for weight, impacts in weighted_terms)
        for doc in range(30)
    ]

    result = top_documents(to_posting_lists(weighted_terms), 30, k)

    expected = sorted(
        (doc for doc in range(30) if scores[doc]), key=lambda doc: -scores[doc]
    )[:k]
    assert result.docs.tolist() == expected and result.scores.tolist() == [
        scores[doc] for doc in expected
    ]


def test_terminates_early_once_top_k_is_determined():
    decreasing_impacts = {doc: 10**6 // (doc + 1) for doc in range(5000)}

    result = top_documents(
        to_posting_lists([(3, decreasing_impacts), (2, decreasing_impacts)]), 5000, 10
    )

    assert result.docs.tolist() == list(range(10)) and result.postings_read == 20


@pytest.mark.parametrize("k", [1, 4, 500])
def test_search_matches_brute_force(spark, k):
    result = search_documents(
        with_clashing_columns(table(spark, DOCS)), make_queries_df(spark, ITEMS), k
    )

    assert Counter(map(tuple, result.collect())) == brute_force(DOCS, ITEMS, k)


def test_saved_sharded_index_handles_multiple_query_blocks_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lexical_search, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lexical_search, "QUERIES_PER_BLOCK", 3)
    LexicalIndex.build(table(spark, DOCS), shard_bytes=3000).save(
        str(tmp_path / "index")
    )

    index = LexicalIndex.load(spark, str(tmp_path / "index"))

    assert index.lists.select("shard").distinct().count() > 10
    assert Counter(
        map(tuple, index.search(make_queries_df(spark, ITEMS), 4).collect())
    ) == brute_force(DOCS, ITEMS, 4)


def test_ties_rank_by_id_when_duplicates_exceed_shard_capacity(spark):
    docs = spark.range(100_000, numPartitions=1).selectExpr(
        "-id AS doc_id", "if(id % 2 = 0, 'a', 'b') AS text"
    )

    result = (
        search_documents(docs, make_queries_df(spark, [(1, "a")]), 3)
        .orderBy("rank")
        .collect()
    )

    assert [row.doc_id for row in result] == [-99_998, -99_996, -99_994]


@pytest.mark.parametrize(
    "docs, items", [([], ITEMS), (DOCS, []), (edge_case_rows()[:3], ITEMS)]
)
def test_empty_corpus_or_queries_return_no_rows(spark, docs, items):
    assert (
        search_documents(table(spark, docs), make_queries_df(spark, items)).collect()
        == []
    )


def test_ranked_search_matches_reference_sql(spark, typical_dir):
    assert_same(
        queries.ranked_search(spark, typical_dir),
        run_sql(typical_dir, queries.RANKED_SEARCH_SQL),
    )
