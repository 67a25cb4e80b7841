"""Check every query that has a SQL equivalent against DuckDB on typical, edge-case and empty tables."""

import pytest

from echosift.plans import catalog
from tests.compare import assert_same, physical_plan, run_sql

QUERIES = {name: query for name, query in catalog.queries().items() if query.sql}


@pytest.fixture(scope="module")
def outcomes(request, spark, side_by_side, selected_cases):
    def run(name, data_dir):
        result_df = QUERIES[name].run(spark, data_dir)
        return result_df.toArrow(), physical_plan(result_df)

    cases = [(case["name"], case["tables"]) for case in selected_cases]
    return {
        (name, tables): side_by_side.submit(run, name, request.getfixturevalue(tables))
        for name, tables in cases
    }


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["typical_dir", "awkward_dir", "empty_dir"])
def test_query_matches_its_sql(request, outcomes, name, tables):
    result, plan = outcomes[name, tables].result()

    assert_same(result, run_sql(request.getfixturevalue(tables), QUERIES[name].sql))
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
