"""Tests that each query with reference SQL returns the same columns, types and rows as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from remitlens.queries.catalog import all_queries, sql_statements
from tests.compare import assert_matches_sql

QUERIES = all_queries()
STATEMENTS = sql_statements()

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "ExistingRDD",
)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, messy_dir, empty_dir):
    """Run the selected comparisons in a thread pool, since query planning dominates runtime on small tables."""
    data_dirs = {"sample": sample_dir, "messy": messy_dir, "empty": empty_dir}

    def check_query(name: str, tables: str) -> None:
        result = QUERIES[name](spark, data_dirs[tables])
        assert_matches_sql(result, data_dirs[tables], STATEMENTS[name])
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(check_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name, query in QUERIES.items()
        if not query.__doc__ or f"`{name}`" not in docs
    ] == []
