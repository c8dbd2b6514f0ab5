"""Compare queries with their DuckDB reference SQL on sample, edge-case and empty inputs."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from starhash.queries import catalog, sql
from tests.support import (
    assert_same_rows,
    data_dir,
    get_expected_arrow,
    collect_sorted_rows,
    to_arrow,
)

QUERIES = catalog()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.definitions()]
INPUTS = ("sample", "odd", "empty")

# Expected row counts on empty input for queries without reference SQL. Defaults to 0 if unlisted.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_gap_quantiles": 7,
    "forest_gap_distribution": 15,
    "full_run": 7,
    "incident_report": 4,
    "publish_report": 1,
    "serving_refresh": 7,
}


@pytest.fixture(scope="module")
def folders(odd_dir, empty_dir) -> dict[str, str]:
    return dict(zip(INPUTS, (data_dir("sf0.01"), odd_dir, empty_dir)))


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str, source: str) -> object:
        return to_arrow(QUERIES[name](spark, folders[source]))

    cases = [
        (item.callspec.params["name"], item.callspec.params["source"])
        for item in request.session.items
        if item.originalname == "test_query_matches_its_sql"
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("source", INPUTS)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(results, folders, name, source):
    actual = results[name, source].result()
    expected = to_arrow(get_expected_arrow(name, folders[source]))
    assert_same_rows(actual, expected)
    assert actual.schema.types == expected.schema.types


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_accepts_empty_input(spark, empty_dir, name):
    assert len(
        collect_sorted_rows(QUERIES[name](spark, empty_dir))
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
