"""Test each query against its reference SQL, where defined, on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from lessonlake.cli import named_queries
from lessonlake.expected import expected_sql
from lessonlake.session import session_options
from tests.compare import assert_matches_sql
from tests.conftest import LARGE_DATA_OPTIONS

QUERIES = {
    name: query for name, query in named_queries().items() if expected_sql(query)
}
SCENARIOS = {
    "sample": ("sample_dir", {}),
    "awkward": ("awkward_dir", {}),
    "awkward_as_if_large": ("awkward_dir", LARGE_DATA_OPTIONS),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark):
    """Run a scenario's selected comparisons concurrently, since each is too small to saturate the cores."""
    fixture_name, options = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    selected_queries = [
        case["query"] for case in cases if case["comparisons"] == request.param
    ]
    with session_options(spark, options), ThreadPoolExecutor(6) as pool:
        yield {
            query: pool.submit(assert_matches_sql, spark, data_dir, query)
            for query in selected_queries
        }


@pytest.mark.parametrize("query", QUERIES.values(), ids=QUERIES)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
