"""Test that every query with a SQL equivalent matches its columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tests.large_plans import planned_as_if_large
from wardlens.crosscheck import sql_files
from wardlens.reports import discover_reports

REPORTS_WITH_SQL = {
    name: query for name, query in discover_reports().items() if name in sql_files()
}

parametrize_queries = pytest.mark.parametrize("name", REPORTS_WITH_SQL)


def run_comparisons_in_parallel(spark, request, data_dir):
    """Run the SQL comparisons for all selected tests that use the calling fixture.

    They run concurrently because a single comparison leaves cores idle.
    """

    def compare_with_sql(name):
        assert_matches_sql(REPORTS_WITH_SQL[name](spark, data_dir), name, data_dir)

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    report_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_with_sql, name) for name in report_names}


@pytest.fixture(scope="module")
def on_realistic(spark, request, sample_dir):
    return run_comparisons_in_parallel(spark, request, sample_dir)


@pytest.fixture(scope="module")
def on_messy(spark, request, messy_dir):
    with planned_as_if_large(spark):
        return run_comparisons_in_parallel(spark, request, messy_dir)


@pytest.fixture(scope="module")
def on_empty(spark, request, empty_dir):
    return run_comparisons_in_parallel(spark, request, empty_dir)


@parametrize_queries
def test_matches_sql_on_realistic_tables(on_realistic, name):
    on_realistic[name].result()


@parametrize_queries
def test_matches_sql_on_messy_tables_with_large_table_plans(on_messy, name):
    on_messy[name].result()


@parametrize_queries
def test_matches_sql_on_empty_tables(on_empty, name):
    on_empty[name].result()
