"""Tests that Store commits are atomic across tables and never delete data files."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from stormstock.sources import store as store_module
from stormstock.sources.store import Store, Table
from tests.support.frames import assert_same_rows, create_df

SCHEMA = "key string, value int"
UNPARTITIONED_TABLE = Table("plain", SCHEMA)
PARTITIONED_TABLE = Table("by_key", SCHEMA, partition="key")
MAX_MERGE_TABLE = Table(
    "greatest",
    SCHEMA,
    merge=lambda df: df.groupBy("key").agg(F.max("value").alias("value")),
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, SCHEMA, pairs)


def test_unwritten_or_truncated_table_reads_as_empty_with_schema(store, rows):
    unwritten_df = store.read(UNPARTITIONED_TABLE)
    store.commit(UNPARTITIONED_TABLE.replace(rows(("a", 1))))
    store.commit(UNPARTITIONED_TABLE.replace(rows()))
    for df in (unwritten_df, store.read(UNPARTITIONED_TABLE)):
        assert df.isEmpty() and df.dtypes == [("key", "string"), ("value", "int")]


def test_overwriting_table_from_itself_preserves_reader_snapshot(store, rows):
    store.commit(UNPARTITIONED_TABLE.replace(rows(("a", 1))))
    snapshot_df = store.read(UNPARTITIONED_TABLE)
    old_dirs = store.folders(UNPARTITIONED_TABLE)
    store.commit(
        UNPARTITIONED_TABLE.replace(snapshot_df.withColumn("value", col("value") + 1))
    )
    assert_same_rows(snapshot_df, [("a", 1)])
    assert_same_rows(
        Store(store.spark, store.path).read(UNPARTITIONED_TABLE), [("a", 2)]
    )
    assert store.unused_folders() == old_dirs and Path(old_dirs[0]).is_dir()


def test_failed_write_aborts_entire_commit(store, rows):
    store.commit(UNPARTITIONED_TABLE.replace(rows(("a", 1))), step=1)
    failing_df = store.spark.range(1).select(
        raise_error("no room").alias("key"), lit(1).alias("value")
    )
    with pytest.raises(Exception, match="no room"):
        store.commit(
            UNPARTITIONED_TABLE.replace(rows(("b", 2))),
            PARTITIONED_TABLE.append(failing_df),
            step=2,
        )
    reopened_store = Store(store.spark, store.path)
    assert_same_rows(reopened_store.read(UNPARTITIONED_TABLE), [("a", 1)])
    assert reopened_store.notes == {"step": 1}


def test_conflicting_commit_is_rejected_and_first_commit_is_preserved(store, rows):
    concurrent_store = Store(store.spark, store.path)
    store.commit(UNPARTITIONED_TABLE.append(rows(("a", 1))))
    with pytest.raises(FileExistsError):
        concurrent_store.commit(UNPARTITIONED_TABLE.append(rows(("b", 2))))
    assert_same_rows(
        Store(store.spark, store.path).read(UNPARTITIONED_TABLE), [("a", 1)]
    )


def test_partitions_can_be_read_overwritten_and_cleared_independently(store, rows):
    store.commit(PARTITIONED_TABLE.append(rows(("a", 1), ("b", 2), ("c", 3))))
    store.commit(PARTITIONED_TABLE.replace_partitions(rows(("a", 9)), {"a", "b"}))
    assert_same_rows(store.read(PARTITIONED_TABLE), [("a", 9), ("c", 3)])
    assert len(store.read(PARTITIONED_TABLE, {"c", "z"}).inputFiles()) == 1


def test_appends_to_merge_table_are_upserted_and_compacted(store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "_MAX_PIECES", 3)
    store.commit(MAX_MERGE_TABLE.upsert(rows(("a", 5), ("a", 4))))
    store.commit(MAX_MERGE_TABLE.append(rows(("a", 1), ("b", 1))))
    assert_same_rows(store.read(MAX_MERGE_TABLE), [("a", 5), ("b", 1)])
    store.commit(MAX_MERGE_TABLE.append(rows(("b", 2))))
    assert_same_rows(
        store.spark.read.parquet(*store.folders(MAX_MERGE_TABLE)), [("a", 5), ("b", 2)]
    )
