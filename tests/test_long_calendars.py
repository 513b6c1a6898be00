"""Tests for queries over more report runs than fit in one bitmask word or one backfill batch."""

from __future__ import annotations

from random import Random

import pyarrow.parquet as pq
import pytest

from stormstock.plans import get_named_queries, sql
from stormstock.sources.tables import TABLE_SCHEMAS
from tests.support.frames import (
    create_arrow_table,
    assert_same_rows,
    hour,
    run_sql,
    collect_tuples,
)
from tests.support.inputs import make_alert, facility

RUN_HOURS = [12 * run + 0.001 for run in range(70)]


@pytest.fixture(scope="module")
def season_dir(tmp_path_factory) -> str:
    rng = Random(4)
    output_dir = tmp_path_factory.mktemp("season")
    rows_by_table = {
        "report_runs": [(hour(run_hour),) for run_hour in RUN_HOURS],
        "facilities": [facility(f"D{stock}", stock) for stock in (0, 10, 20, 99)],
        "county_alerts": [
            make_alert(event, run_hour, rng.randrange(5), event=event)
            for run_hour in RUN_HOURS
            for event in ("Flood", "Heat", "Wind")
            if rng.random() < 0.8
        ],
    }
    for table, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(table, [])),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "name", ["compound_hazards", "high_risk_spells", "risk_replay"]
)
def test_query_matches_reference_sql_over_long_calendar(spark, season_dir, name):
    expected = collect_tuples(run_sql(season_dir, sql.statement(name)))
    assert expected
    assert_same_rows(get_named_queries()[name](spark, season_dir), expected)
