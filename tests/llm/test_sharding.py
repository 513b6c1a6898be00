from __future__ import annotations

import math
import zlib
from collections import defaultdict
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from stormstock.llm.queries import shard_assignments
from stormstock.llm.sharding import assign_shards, number_slots, write_shards
from tests.llm.corpora import (
    documents,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import (
    assert_same_rows,
    collect_dicts,
    create_df,
    read_table_rows,
)


def group_values(rows: list[dict], key_col: str, value_col: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key_col]].append(row[value_col])
    return groups


def test_shards_are_balanced_and_slots_are_contiguous(spark, corpus_dir):
    result = shard_assignments(spark, corpus_dir).toArrow()
    docs = read_table_rows(corpus_dir, "documents")
    texts = [(doc["doc_id"], (doc["text"] or "").encode()) for doc in docs]
    assert_same_rows(
        result.drop_columns(["shard", "slot"]),
        [
            (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
            for doc_id, text in texts
        ],
    )
    rows = collect_dicts(result)
    mean_shard_size = sum(row["size"] for row in rows) / 16
    for shard, sizes in group_values(rows, "shard", "size").items():
        assert 0 <= shard < 16 and abs(sum(sizes) - mean_shard_size) <= max(
            row["size"] for row in rows
        )
    for slots in group_values(rows, "shard", "slot").values():
        assert sorted(slots) == list(range(len(slots)))


def test_shard_assignments_match_in_memory_kd_tree(spark):
    rng = Random(5)
    points = [
        (doc_id, rng.random() * 1e4, rng.random(), rng.randint(1, 99))
        for doc_id in range(300)
    ]

    def compute_log_range(subset, axis):
        return math.log1p(max(p[axis] for p in subset)) - math.log1p(
            min(p[axis] for p in subset)
        )

    def partition_points(subset, first_shard, n_shards):
        if n_shards == 1:
            return [(point[0], first_shard) for point in subset]
        axis = max(
            (1, 2),
            key=lambda axis: compute_log_range(subset, axis)
            / compute_log_range(points, axis),
        )
        subset, n_left_shards = (
            sorted(subset, key=lambda point: point[axis]),
            n_shards // 2,
        )
        target_weight = sum(point[3] for point in subset) * n_left_shards / n_shards
        split = min(
            range(len(subset), 0, -1),
            key=lambda n: abs(sum(p[3] for p in subset[:n]) - target_weight),
        )
        return partition_points(
            subset[:split], first_shard, n_left_shards
        ) + partition_points(
            subset[split:], first_shard + n_left_shards, n_shards - n_left_shards
        )

    docs = create_df(spark, "doc_id bigint, x double, y double, weight int", points)
    target_size = math.ceil(sum(point[3] for point in points) / 7)
    sharded_df = assign_shards(docs, col("weight"), ["x", "y"], target_size)
    assert_same_rows(
        sharded_df.select("doc_id", "shard"), partition_points(points, 0, 7)
    )


def test_colocates_small_groups_and_splits_oversized_group(
    spark, tight_limits, tmp_path
):
    rng = Random(6)
    texts = (
        [generate_text(rng, 5) for _ in range(60)] * 2
        + [generate_text(rng, 5)] * 200
        + ["long " * 20]
    )
    docs = with_conflicting_columns(documents(spark, make_document_rows(texts)))
    target_size = math.ceil(sum(map(len, texts)) / 4)
    sharded_df = assign_shards(
        docs, col("n_chars"), ["source", "lang"], target_size, together="text"
    )
    rows = collect_dicts(number_slots(sharded_df))
    for text, shards in group_values(rows, "text", "shard").items():
        assert len(set(shards)) == 1 or text == texts[-2]
    for sizes in group_values(rows, "shard", "n_chars").values():
        assert abs(sum(sizes) - target_size) <= len(texts[-1])

    write_shards(sharded_df.select("doc_id", "text", "shard"), str(tmp_path / "shards"))
    rows.sort(key=lambda row: row["slot"])
    for shard, doc_ids in group_values(rows, "shard", "doc_id").items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            doc_id
            for file in files
            for doc_id in pq.read_table(file)["doc_id"].to_pylist()
        ] == doc_ids
