"""Tests for reading a large register CSV in parallel, using synthetic edge-case records."""

from __future__ import annotations

from random import Random

import pytest

from stormstock.errors import InvalidInput
from stormstock.sources import csv_records, raw_files
from tests.support.frames import assert_same_rows, settings
from tests.support.inputs import HEADER
from tests.support.plain_rules import FacilityFile

SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "1000"}
CELLS = [
    "",
    "plain",
    'in"ch',
    '"a,b"',
    '"\n"',
    '"x\r\ny\n\n""z"',
    '",\n,"more"',
    '"""\n"""',
    "\0",
]


def test_quoted_newlines_are_preserved_across_file_splits(
    spark, tmp_path, tight_limits
):
    rng, expected_records = Random(1), []
    for name in ("a.csv", "b.csv"):
        lines = [",".join(rng.choices(CELLS, k=rng.randint(1, 8))) for _ in range(200)]
        content = "".join(
            line + rng.choice(["\n", "\r\n"]) for line in [HEADER, *lines]
        )
        content += 'last,"never\nclosed'
        (tmp_path / name).write_bytes(content.encode())
        expected_records += FacilityFile(content).records
    with settings(spark, SMALL_PARTITION_CONF):
        register_df = raw_files.read_register(spark, tmp_path)
    assert_same_rows(
        register_df,
        [(row_id, *fields) for row_id, fields in enumerate(expected_records, 1)],
    )


def test_single_file_is_read_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "register.csv").write_text(
        HEADER + '\nD1,"Two\nlines",01001,water,1,1,1' * 500
    )
    with settings(spark, SMALL_PARTITION_CONF):
        records_df = csv_records.read_records(spark, str(tmp_path))
    assert records_df.count() == 501 and records_df.rdd.getNumPartitions() > 10


def test_register_without_header_is_rejected(spark, tmp_path):
    (tmp_path / "register.csv").touch()
    with pytest.raises(
        InvalidInput, match="missing_columns: county_fips,daily_demand_units,"
    ):
        raw_files.read_register(spark, tmp_path)
