"""Tests for each named query against its reference SQL, where one exists."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from storyweave.cli import get_named_queries
from tests.support import assert_same_rows, data_dir, run_duckdb_query, get_query_plan

SCALE = "sf0.01"


def iter_queries_with_sql():
    for name, query in get_named_queries().items():
        module = f"{query.__module__}_sql"
        if find_spec(module) and (
            sql := getattr(import_module(module), name.upper(), None)
        ):
            yield pytest.param(query, sql, id=name)


@pytest.fixture(scope="module")
def results(spark, request):
    """Map each selected query to a future holding its plan and rows.

    Queries run concurrently because small jobs spend most of their time waiting.
    """

    def run_query(query):
        result = query(spark, data_dir(SCALE))
        return get_query_plan(result), result.toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(4) as pool:
        queries = (item.callspec.params["query"] for item in selected)
        yield {query: pool.submit(run_query, query) for query in queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query, sql", list(iter_queries_with_sql()))
def test_query_matches_reference_sql(results, query, sql):
    plan, actual = results[query].result()
    assert (
        "Cartesian" not in plan
        and "NestedLoop" not in plan
        and "BatchEvalPython" not in plan
    )
    assert_same_rows(actual, run_duckdb_query(sql, data_dir(SCALE)))
