"""Test that each query with a reference SQL statement of the same name returns identical results."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import assert_same_rows, run_sql


def build_module_cases(
    query_module_name: str, sql_module_name: str, dir_fixture: str
) -> list:
    sql_module = import_module(sql_module_name)
    return [
        pytest.param(
            query,
            getattr(sql_module, name.upper()),
            dir_fixture,
            id=f"{name}-{dir_fixture}",
        )
        for name, query in inspect.getmembers(
            import_module(query_module_name), inspect.isfunction
        )
        if query.__module__ == query_module_name and hasattr(sql_module, name.upper())
    ]


def build_package_cases(packages: tuple[str, ...], dir_fixture: str) -> list:
    return [
        case
        for name in packages
        for case in build_module_cases(
            f"nephra.{name}.queries", f"nephra.{name}.sql", dir_fixture
        )
    ]


PACKAGES = ("plans", "reports", "evaluation", "learning", "jobs")
CASES = [
    *build_package_cases(PACKAGES, "awkward_dir"),
    *build_module_cases("nephra.plans.steps", "nephra.plans.steps_sql", "awkward_dir"),
    *build_package_cases(PACKAGES, "data_dir"),
    *build_package_cases(("reports", "jobs"), "empty_dir"),
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected Spark queries, run concurrently because one small query leaves most cores idle."""

    def run_query(query, input_dir: str):
        return query(spark, input_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["folder"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "statement", "folder"), CASES)
def test_query_matches_reference_sql(request, results, query, statement, folder):
    expected = run_sql(statement, request.getfixturevalue(folder))
    assert expected.num_rows > 0 or folder == "empty_dir"
    assert_same_rows(results[query, folder].result(), expected)
