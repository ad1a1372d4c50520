"""Every query with a reference SQL statement must return the same rows and schema as that statement."""

import importlib
import inspect

import pytest

from tests.compare import assert_same_rows, run_sql

MODULES = ("feeds", "exports", "reports", "series", "models", "updates", "streams")


def _iter_queries_with_sql():
    for module_name in MODULES:
        query_module = importlib.import_module(f"tillcast.queries.{module_name}")
        sql_module = importlib.import_module(f"tillcast.queries.{module_name}_sql")
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if sql := getattr(sql_module, name.upper(), None):
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize("query, sql", list(_iter_queries_with_sql()))
def test_query_matches_sql(result_of, data_dir, query, sql):
    actual = result_of(query)
    expected = run_sql(sql, data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
