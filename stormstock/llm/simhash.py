"""Group near-duplicate documents by SimHash, using a grid index over segment bit counts.

Each fingerprint is embedded as a point whose coordinates are the bit counts of its 32 two-bit
segments. Flipping a bit changes one coordinate by one, so the Manhattan distance between points is
a lower bound on the Hamming distance between fingerprints. Wider segments would not scale: their
counts concentrate around the mean, so a cell would hold a fixed fraction of any corpus.

Points within distance d differ on at most d axes. With the axes partitioned into b blocks, they
share a cell in at least one of the grids spanning b - d blocks. The range join therefore compares
points only within a cell, first by Manhattan distance and then by exact Hamming distance.
"""

from __future__ import annotations

from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from stormstock.llm.columns import (
    document_key,
    text_bytes,
    unique_column_name,
    with_lookup,
)
from stormstock.llm.workers import assign_bucket
from stormstock.scale.components import with_component
from stormstock.scale.staging import (
    broadcast_if_small,
    checkpoint,
    checkpoint_with_aggregate,
)
from stormstock.scale.tasks import estimate_task_count
from stormstock.session import SLICE_ROWS

_SEED = 42
_AXES = 32
_LOW_BITS = 0x5555555555555555
# Probability that two unrelated fingerprints have the same bit count in a segment.
_SAME_COUNT = 3 / 8
# Grid resolution is chosen so that a point shares a cell with about this many unrelated points.
_TARGET_POINTS_PER_CELL = 8
_TILES_PER_SLICE = 200
_SAMPLES_PER_TILE = 16
_VOTE_BATCH_SIZE = 65_535


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of UTF-8 bytes as a signed 64-bit integer.

    ASCII letters are lowercased, and each space-joined word shingle is hashed with XXH64. A text
    with fewer than ``shingle_words`` words is a single shingle. A bit is set only if it is set in
    more than half of the hashes, so ties and texts without words give 0.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return compute_fingerprints(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_bits``. The component id
    is the lowest ``doc_id`` in the connected component, or null if all of its ids are null.
    """
    return _assign_components(docs, shingle_words, max_bits).select(
        "document.doc_id",
        _to_hex(col("fingerprint")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate group, once even if that row is duplicated."""
    duplicates = (
        _assign_components(docs, shingle_words, max_bits)
        .groupBy("document", (col("document") == col("leader")).alias("leads"))
        .count()
        .filter(~col("leads") | (col("count") > 1))
        .select("document", "leads")
    )
    duplicates, duplicate_leader_count = checkpoint_with_aggregate(
        duplicates, count_if("leads")
    )
    is_leader_col = unique_column_name(docs, "_leads")
    key_col = unique_column_name(docs, "_document")
    flagged_docs = with_lookup(
        docs, document_key(), duplicates, lambda is_leader: {is_leader_col: is_leader}
    )
    deduplicated = flagged_docs.filter(col(is_leader_col).isNull())
    if duplicate_leader_count:
        duplicate_leaders = flagged_docs.filter(col(is_leader_col)).withColumn(
            key_col, document_key()
        )
        deduplicated = deduplicated.unionByName(
            duplicate_leaders.dropDuplicates([key_col]).drop(key_col)
        )
    return deduplicated.drop(is_leader_col)


def find_spanning_edges(
    fingerprints: DataFrame, fingerprint_count: int, max_bits: int
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within ``max_bits``.

    Expects distinct fingerprints. ``fingerprint_count`` only tunes the grid resolution.
    """
    if not 0 <= max_bits < _AXES // 2:
        raise ValueError(f"max_bits must be from 0 to {_AXES // 2 - 1}.")
    spark = fingerprints.sparkSession
    masks = _grid_masks(fingerprint_count, max_bits)
    row_count = fingerprint_count * len(masks)
    slice_rows = SLICE_ROWS.of(spark)
    points = fingerprints.select(
        "fingerprint", _embed_fingerprint(col("fingerprint")).alias("point")
    )
    cells = [xxhash64(lit(mask), col("point").bitwiseAND(mask)) for mask in masks]
    points = points.repartition(estimate_task_count(spark, row_count))
    cell_points = points.withColumn("cell", explode(array(cells)))
    return (
        _split_skewed_cells(cell_points, max(2, slice_rows // _TILES_PER_SLICE))
        .groupBy(assign_bucket(spark, col("cell"), row_count, slice_rows))
        .applyInArrow(
            lambda bucket: _range_join(bucket, max_bits), "one long, other long"
        )
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [words[shift:] for shift in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])


def _to_hex(fingerprint: Column) -> Column:
    return lpad(lower(F.hex(fingerprint)), 16, "0")


def _assign_components(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and group representative (``leader``)."""
    fingerprint = col("fingerprint")
    document = col("document")
    doc_fingerprints = checkpoint(
        docs.select(
            document_key().alias("document"),
            simhash(text_bytes(), shingle_words).alias("fingerprint"),
        )
    )
    # Deduplicate by fingerprint so that each one contributes a single point to the join.
    nulls_last = struct(document["doc_id"].isNull().alias("no_id"), document)
    distinct_fingerprints, fingerprint_count = checkpoint_with_aggregate(
        doc_fingerprints.groupBy(fingerprint).agg(
            F.min(nulls_last).alias("least"), F.count("*").alias("n")
        ),
        F.count("*"),
    )
    edges = find_spanning_edges(
        distinct_fingerprints, fingerprint_count, max_bits
    ).select(F.hex("one"), F.hex("other"))
    members = checkpoint(
        with_component(distinct_fingerprints, F.hex(fingerprint), edges)
    )
    leaders = (
        members.groupBy("component")
        .agg(F.min("least")["document"].alias("leader"), F.sum("n").alias("documents"))
        .filter(col("documents") > 1)
    )
    leader_lookup = members.join(broadcast_if_small(leaders), "component").select(
        fingerprint, "leader"
    )
    return with_lookup(
        doc_fingerprints,
        fingerprint,
        leader_lookup,
        lambda leader: {"leader": coalesce(leader, document)},
    )


def _embed_fingerprint(fingerprint: Column) -> Column:
    """Replace each two-bit segment with its bit count in unary: 00, 01 or 11.

    In this encoding, the Manhattan distance between two points is the popcount of their XOR.
    """
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def _grid_masks(point_count: int, max_bits: int) -> list[int]:
    """Return the cell-key bitmask for each grid. Larger inputs get more, finer grids."""
    for block_count in range(max_bits + 1, _AXES // 2 + 1):
        if (
            point_count * _SAME_COUNT ** (_AXES * (1 - max_bits / block_count))
            <= _TARGET_POINTS_PER_CELL
        ):
            break
    masks = [
        sum(
            0b11 << 2 * axis
            for axis in range(_AXES)
            if axis % block_count in grid_blocks
        )
        for grid_blocks in combinations(range(block_count), block_count - max_bits)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _split_skewed_cells(cell_points: DataFrame, points_per_tile: int) -> DataFrame:
    """Salt each skewed cell into sub-buckets and create a new cell for every pair of them.

    Skew is estimated from a sample, which affects only load balancing and not the result.
    """
    stride = max(1, points_per_tile // _SAMPLES_PER_TILE)
    skewed_cells = (
        cell_points.filter(xxhash64("fingerprint") % stride == 0)
        .groupBy("cell")
        .agg(ceil(F.count("*") * stride / points_per_tile).alias("pieces"))
        .filter(col("pieces") > 2)
    )
    salt_count = coalesce("pieces", lit(1))
    salt = pmod(xxhash64("fingerprint", "cell"), salt_count)
    tile_key = xxhash64("cell", least(salt, "partner"), greatest(salt, "partner"))
    return (
        cell_points.join(broadcast_if_small(skewed_cells), "cell", "left")
        .withColumn("partner", explode(sequence(lit(0), salt_count - 1)))
        .filter((salt_count == 1) | (salt != col("partner")))
        .select("fingerprint", "point", tile_key.alias("cell"))
    )


def _range_join(bucket: pa.Table, max_bits: int) -> pa.Table:
    """Self-join each cell and return an edge from every non-root fingerprint to its root."""
    sorted_bucket = bucket.sort_by("cell")
    cells, points, fingerprints = (
        sorted_bucket[name].to_numpy() for name in ("cell", "point", "fingerprint")
    )
    distinct_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct_fingerprints))
    active = np.arange(len(cells))
    for offset in count(1):
        active = active[active + offset < len(cells)]
        active = active[cells[active] == cells[active + offset]]
        if not len(active):
            break
        matches = active[
            np.bitwise_count(_xor_pairs(points, active, offset)) <= max_bits
        ]
        matches = matches[
            np.bitwise_count(_xor_pairs(fingerprints, matches, offset)) <= max_bits
        ]
        roots = _union_components(roots, nodes[matches], nodes[matches + offset])
    is_non_root = roots != np.arange(len(roots))
    return pa.table(
        {
            "one": distinct_fingerprints[is_non_root],
            "other": distinct_fingerprints[roots[is_non_root]],
        }
    )


def _xor_pairs(values: np.ndarray, indices: np.ndarray, offset: int) -> np.ndarray:
    return (values[indices] ^ values[indices + offset]).view(np.uint64)


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Apply union-find to the edges and return each node's root, the lowest in its component."""
    while not np.array_equal(*(edge_roots := (roots[src], roots[dst]))):
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
