"""Result and plan checks for every named query on the sample, edge-case and empty datasets.

Exact results are compared with the query's reference SQL or a brute-force implementation.
"""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, rank

from stormstock.plans import get_named_queries, sql
from stormstock.sources.tables import TABLE_SCHEMAS
from tests.support import brute_force
from tests.support.frames import (
    LOW_THRESHOLD_CONF,
    create_arrow_table,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    collect_tuples,
)
from tests.support.query_runs import query_runner

QUERIES = list(get_named_queries())
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.list_statement_names()]
QUERIES_WITH_BRUTE_FORCE = [name for name in QUERIES if hasattr(brute_force, name)]
CONF_BY_DATASET = {"sample": {}, "awkward": LOW_THRESHOLD_CONF, "empty": {}}

# Operators that compare all row pairs, run row-at-a-time Python UDFs, or use a single partition.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Coalesce 1\b"
    r"|Sort \[.*\n.*Exchange SinglePartition"
)


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for table, schema in TABLE_SCHEMAS.items():
        pq.write_table(create_arrow_table(schema, []), empty_dir / f"{table}.parquet")
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": str(empty_dir)}


@pytest.fixture(scope="module")
def run_of(spark, folders, request):
    """Yield a lookup of runs by query and dataset, presubmitting those the selected tests need."""
    with query_runner(spark) as submit:
        futures = {}

        def get_or_submit(name, tables):
            if (name, tables) not in futures:
                futures[name, tables] = submit(
                    name, folders[tables], CONF_BY_DATASET[tables]
                )
            return futures[name, tables]

        for test in request.session.items:
            if request.fixturename in test.fixturenames:
                get_or_submit(**test.callspec.params)
        yield lambda name, tables: get_or_submit(name, tables).result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_reference_sql(run_of, folders, tables, name):
    expected = run_sql(folders[tables], sql.statement(name))
    result = run_of(name, tables).rows
    assert len(expected) > 0
    assert result.column_names == expected.column_names
    assert_same_rows(result, collect_tuples(expected))


@pytest.mark.parametrize("name", QUERIES_WITH_BRUTE_FORCE)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_brute_force(run_of, folders, tables, name):
    expected = list(getattr(brute_force, name)(folders[tables]))
    assert len(expected) > 0
    assert_same_rows(run_of(name, tables).rows, expected)


def test_pattern_detects_unscalable_operators(spark):
    df = spark.range(9)
    for result_df in (
        df.join(df.toDF("other"), col("id") < col("other")),
        df.select(rank().over(Window.orderBy(desc("id")))),
    ):
        assert UNSCALABLE_OPERATOR_PATTERN.search(get_physical_plan(result_df))


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample"])
def test_query_plans_have_no_unscalable_operators(run_of, tables, name):
    for plan in run_of(name, tables).plans:
        assert not UNSCALABLE_OPERATOR_PATTERN.search(plan), plan


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty"])
def test_empty_input_returns_empty_result_with_same_schema(run_of, tables, name):
    result = run_of(name, tables).rows
    sample_result = run_of(name, "sample").rows
    assert len(result) == 0
    assert (result.schema.names, result.schema.types) == (
        sample_result.schema.names,
        sample_result.schema.types,
    )
