"""Tests that every query with reference SQL matches the result of running that SQL in DuckDB."""

import re

import pytest

from gradewood.plans import (
    deliveries,
    deliveries_sql,
    evaluation,
    evaluation_sql,
    samples,
    samples_sql,
    scoring,
    scoring_sql,
    updates,
    updates_sql,
)
from tests.compare import assert_matches_sql, get_physical_plan

QUERY_SQL_CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in [
        (deliveries, deliveries_sql),
        (samples, samples_sql),
        (scoring, scoring_sql),
        (evaluation, evaluation_sql),
        (updates, updates_sql),
    ]
    for name, query in vars(query_module).items()
    if getattr(query, "__module__", None) == query_module.__name__
    and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_CASES)
def test_query_matches_reference_sql(spark, request, query, sql, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = query(spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, sql, data_dir)
