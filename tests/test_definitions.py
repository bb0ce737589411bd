"""Verify that each query with a SQL definition returns the same result as that SQL.

Query planning dominates the runtime on tables this small, so the checks run concurrently and each
test waits for its own result.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.support import CLUSTER_LIKE_CONF, assert_matches_sql, create_session
from tillhouse.catalog import discover_queries
from tillhouse.definitions import load_sql_definitions
from tillhouse.errors import NoSalesError

QUERIES = discover_queries()
DEFINITIONS = load_sql_definitions()
QUERIES_REQUIRING_SALES = {
    "build_star_schema",
    "refresh_warehouse",
    "resume_warehouse_refresh",
}
CONF_BY_DATASET = {"sample": {}, "awkward": CLUSTER_LIKE_CONF, "empty": {}}
CASES = [
    (tables, name)
    for tables in CONF_BY_DATASET
    for name in QUERIES
    if name in DEFINITIONS or tables == "empty"
]


def check(spark: SparkSession, tables: str, folder: str, name: str) -> None:
    spark = create_session(spark, CONF_BY_DATASET[tables])
    if tables == "empty" and name in QUERIES_REQUIRING_SALES:
        with pytest.raises(NoSalesError):
            QUERIES[name](spark, folder)
    elif name in DEFINITIONS:
        assert_matches_sql(QUERIES[name](spark, folder), folder, DEFINITIONS[name])
    else:
        assert QUERIES[name](spark, folder).collect() == []


@pytest.fixture(scope="module")
def outcomes(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.function is test_query_returns_what_it_is_defined_to
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    dataset_dirs = {
        tables: request.getfixturevalue(f"{tables}_dir") for tables, _ in selected_cases
    }
    yield {
        (tables, name): pool.submit(check, spark, tables, dataset_dirs[tables], name)
        for tables, name in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_returns_what_it_is_defined_to(outcomes, tables, name):
    outcomes[tables, name].result()


def test_every_sql_definition_has_matching_query():
    assert set(DEFINITIONS) <= set(QUERIES)
