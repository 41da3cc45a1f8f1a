"""Check that each query with a SQL equivalent returns the same results as its SQL statement."""

import pyarrow as pa
import pytest

from prodrome.queries import statements
from prodrome.queries.catalog import QUERIES
from tests.support import (
    assert_same_rows,
    run_queries_concurrently,
    stated,
    without_broadcasts,
)

QUERIES_WITH_SQL = [name for name in QUERIES if name in statements.names()]


def run(spark, data_dir, names=QUERIES_WITH_SQL):
    return run_queries_concurrently(
        spark, map(QUERIES.get, names), data_dir, lambda df: df.toArrow()
    )


@pytest.fixture(scope="module")
def sample_results(spark, small_data):
    return run(spark, small_data)


@pytest.fixture(scope="module")
def odd_results(spark, odd_data):
    with without_broadcasts(spark):
        return run(spark, odd_data)


@pytest.fixture(scope="module")
def empty_results(spark, empty_data):
    return run(spark, empty_data)


def _normalize_type_name(data_type):
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_query_matches_sql(get_result, name, data_dir):
    actual = get_result(QUERIES[name])
    expected = stated(name, data_dir)
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type_name, actual.schema.types)) == list(
        map(_normalize_type_name, expected.schema.types)
    )
    assert_same_rows(actual, expected)
    return actual.num_rows


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(sample_results, small_data, name):
    assert assert_query_matches_sql(sample_results, name, small_data) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_without_broadcast_joins(
    odd_results, odd_data, name
):
    assert assert_query_matches_sql(odd_results, name, odd_data) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_empty_tables(empty_results, empty_data, name):
    assert_query_matches_sql(empty_results, name, empty_data)
