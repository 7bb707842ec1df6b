"""Check every query that has an exact result against its reference DuckDB SQL."""

from importlib import import_module

import pytest

from tests.comparing import assert_query_matches_sql


def discover_queries_with_sql():
    for package in ("operators", "plans", "quality", "reports", "monitoring", "mining"):
        queries = import_module(f"tillhouse.{package}.queries")
        for constant_name, sql in vars(
            import_module(f"tillhouse.{package}.sql")
        ).items():
            if constant_name.endswith("_SQL"):
                query_name = constant_name.removesuffix("_SQL").lower()
                yield pytest.param(getattr(queries, query_name), sql, id=query_name)


@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_matches_sql(spark, dataset, awkward_dataset, empty_dataset, query, sql):
    assert_query_matches_sql(
        spark, query, sql, [dataset, awkward_dataset, empty_dataset]
    )
