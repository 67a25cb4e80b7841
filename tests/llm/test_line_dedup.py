import random
from collections import Counter

import pytest

from echosift.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.llm.corpus import edge_case_rows, prose, table, with_clashing_columns


def brute_force(
    texts: dict[int, str], min_lines: int, min_chars: int
) -> dict[int, str]:
    """Track every span of non-blank lines and remove duplicates that reach `min_lines` or `min_chars`."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = text.split("\n")
        line_numbers = [i for i, line in enumerate(lines) if line.strip()]
        removed = set()
        for start in range(len(line_numbers)):
            for end in range(start + 1, len(line_numbers) + 1):
                span = tuple(lines[i].strip() for i in line_numbers[start:end])
                if span in seen and (
                    len(span) >= min_lines or sum(map(len, span)) >= min_chars
                ):
                    removed.update(line_numbers[start:end])
                seen.add(span)
        results[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
    return results


@pytest.mark.parametrize("min_lines, min_chars", [(3, 200), (5, 30), (1, 200)])
def test_matches_brute_force_on_texts_with_few_distinct_lines(
    spark, min_lines, min_chars
):
    rng = random.Random(min_lines)
    lines = ["", " ", "a", "a\r", " b", "cc", "d" * 12, "e" * 20, "f" * 120, "g" * 210]
    texts = {
        doc_id: "\n".join(rng.choices(lines, k=rng.randint(1, 14)))
        for doc_id in range(-20, 130)
    }

    result = dedup_lines(
        table(spark, list(texts.items())), min_lines, min_chars
    ).collect()

    assert {row.doc_id: row.text for row in result} == brute_force(
        texts, min_lines, min_chars
    )


def test_detects_duplicate_span_whose_lines_first_occur_separately(spark):
    rows = [
        (1, "x\none\ny\ntwo\nz\nthree"),
        (2, "one\ntwo\nthree"),
        (3, "head\none\ntwo\nthree\ntail"),
    ]

    result = {
        row.doc_id: (row.text, row.removed_lines)
        for row in dedup_lines(table(spark, rows)).collect()
    }

    assert result == {
        1: (rows[0][1], []),
        2: (rows[1][1], []),
        3: ("head\ntail", [1, 2, 3]),
    }


def test_keeps_only_first_occurrence_of_shared_passage_without_python_udfs(spark):
    passage = prose(0, 55)
    docs = table(
        spark,
        [(doc_id, f"start {doc_id}\n{passage}\nend {doc_id}") for doc_id in range(600)],
    )

    result = dedup_lines(docs)

    assert [row.doc_id for row in result.collect() if passage in row.text] == [0]
    assert "Python" not in result._jdf.queryExecution().optimizedPlan().toString()


def test_preserves_edge_case_rows_and_clashing_columns_and_drops_full_duplicates(spark):
    duplicates = [(1, prose(1)), (2, prose(1)), (3, prose(1) + "\nmore")]
    docs = with_clashing_columns(table(spark, edge_case_rows() + duplicates))

    result = drop_repeated_lines(docs)

    expected = with_clashing_columns(
        table(spark, [*edge_case_rows(), duplicates[0], (3, "more")])
    )
    assert result.columns == docs.columns
    assert Counter(result.fillna(0, "n_chars").collect()) == Counter(expected.collect())


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(table(spark, [])).collect() == []
