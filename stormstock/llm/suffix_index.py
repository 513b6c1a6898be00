"""An incremental corpus index, stored as log-structured levels of sparse suffix arrays.

Each new batch of documents gets a suffix array, which is merge-joined with every existing level to
find suffixes with a long common prefix. The array then becomes a level itself, and levels with the
same batch count are compacted, like carries in a binary counter. After n batches there are
O(log n) levels, and each suffix has been rewritten at most log n times.

The arrays are sparse because suffixes are sampled with minimizers. In each window of the match
length, only the suffix whose leading bytes have the lowest hash is indexed. Identical windows have
the same minimizer, so no long match is missed, and there is about one entry per half window. A
suffix's context is the range of text covered by the windows that selected it.

Each level is a Parquet table, bucketed and sorted by the suffixes' leading bytes, so scans and
merges stream through sorted files without a shuffle. Levels are deduplicated on that prefix; the
dropped suffixes have already been recorded as matches. A passage that appears in every document
therefore needs only one entry.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
)

from stormstock.llm.columns import document_key, text_bytes
from stormstock.llm.workers import sliced
from stormstock.scale.staging import StagedTable, broadcast_if_small, shuffles_released
from stormstock.sources.filesystem import Folder

# Number of leading bytes used to sort and compare suffixes.
PREFIX_BYTES = 32

# ``anchor`` is the suffix's offset within its context. ``batch`` and ``row`` distinguish
# duplicate rows.
_LOCATION = (
    "document struct<doc_id: long, text_hash: long>, batch int, row long, "
    "start int, length int, anchor int, context_hash binary"
)
_SUFFIXES = f"prefix binary, {_LOCATION}"
_LEVEL = f"prefix binary, place struct<{_LOCATION}>"
_WINDOW_BATCH_SIZE = 1 << 17


class SuffixIndex:
    """A suffix index created in, or reopened from, a folder. Supports only a single writer."""

    def __init__(self, spark: SparkSession, folder: str, match_bytes: int = 400):
        if match_bytes < PREFIX_BYTES:
            raise ValueError(f"Matches must have at least {PREFIX_BYTES} bytes.")
        self.match_bytes = match_bytes
        self._spark = spark
        self._path = folder
        self._folder = Folder(spark, folder)
        self._written: set[str] = set()
        self._state = {
            "match_bytes": match_bytes,
            "buckets": int(spark.conf.get("spark.sql.shuffle.partitions")),
            "levels": [],
            "matches": [],
        }
        if latest_commit := self._folder.last_match("batch-*.json"):
            self._state = json.loads(self._folder.read_text(latest_commit))
        if self._state["match_bytes"] != match_bytes:
            raise ValueError(
                f"{folder} indexes matches of {self._state['match_bytes']} bytes."
            )

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [batches for batches, _ in self._state["levels"]]

    def add(self, docs: DataFrame, batches: int = 1) -> None:
        """Index new documents in one or more batches, using a single pass over the texts.

        Each batch is committed atomically, so an interrupted batch leaves the index unchanged.
        """
        first_batch_id = len(self._state["matches"])
        texts = docs.select(
            document_key().alias("document"),
            (first_batch_id + pmod(F.hash("doc_id"), lit(batches))).alias("batch"),
            monotonically_increasing_id().alias("row"),
            text_bytes().alias("text"),
        )
        sampled = texts.mapInArrow(
            partial(_sample_suffixes, self.match_bytes), _SUFFIXES
        )
        suffixes = StagedTable.of(sampled, "suffixes")
        with shuffles_released(self._spark):
            for batch_id in range(first_batch_id, first_batch_id + batches):
                self._add_batch(
                    batch_id, suffixes.rows.filter(col("batch") == batch_id)
                )
        suffixes.discard()

    def matches(self) -> DataFrame:
        """Return all indexed suffixes that share a ``prefix``, with their context locations."""
        paths = [f"{self._path}/{name}" for name in self._state["matches"]]
        return self._spark.read.schema(_SUFFIXES).parquet(*paths).distinct()

    def _add_batch(self, batch_id: int, suffixes: DataFrame) -> None:
        entries = suffixes.groupBy("prefix").agg(
            F.min(struct(*suffixes.columns[1:])).alias("place"),
            count("*").alias("suffixes"),
        )
        new_level = self._write_level(
            entries.repartition(self._state["buckets"], "prefix")
        )
        matches_dir = self._new_name("matches")
        self._scanned(suffixes, new_level).write.parquet(
            f"{self._path}/{matches_dir}", compression="zstd"
        )

        levels = [*self._state["levels"], [1, new_level]]
        obsolete_levels = []
        while len(levels) > 1 and levels[-1][0] == levels[-2][0]:
            (size, newer), (_, older) = levels.pop(), levels.pop()
            merged = self._aligned(newer, older, "full").select(
                "prefix", coalesce("old_place", "place").alias("place")
            )
            levels.append([2 * size, self._write_level(merged)])
            obsolete_levels += [newer, older]

        state = self._state | {
            "levels": levels,
            "matches": [*self._state["matches"], matches_dir],
        }
        self._folder.create_text(f"batch-{batch_id:09d}.json", json.dumps(state))
        self._state = state
        for level in self._written.intersection(obsolete_levels):
            self._folder.remove(level)

    def _scanned(self, suffixes: DataFrame, new_level: str) -> DataFrame:
        """Return both sides of each match within the new level or against an existing level."""
        batch_hits = self._level(new_level).filter(col("suffixes") > 1)
        hits = batch_hits.select(
            "prefix", lit(None).cast(f"struct<{_LOCATION}>").alias("old_place")
        )
        for _, level in self._state["levels"]:
            hits = hits.union(
                self._aligned(new_level, level, "inner").select(*hits.columns)
            )
        matched_prefixes = broadcast_if_small(hits.select("prefix"))
        old_suffixes = hits.filter(col("old_place").isNotNull()).select(
            "prefix", "old_place.*"
        )
        return suffixes.join(matched_prefixes, "prefix", "left_semi").union(
            old_suffixes
        )

    def _aligned(self, newer: str, older: str, how: str) -> DataFrame:
        """Join two levels on ``prefix`` with a sort-merge join of their presorted buckets."""
        older_df = self._level(older).select("prefix", col("place").alias("old_place"))
        return self._level(newer).join(older_df.hint("merge"), "prefix", how)

    def _new_name(self, kind: str) -> str:
        name = f"{kind}_{uuid.uuid4().hex}"
        self._written.add(name)
        return name

    # Spark tracks bucketing only in its catalog, so tables are registered and immediately dropped.
    # They are external, so their files remain and DataFrames already created from them stay valid.

    def _write_level(self, entries: DataFrame) -> str:
        """Write a level and return its name. Each input partition must hold one bucket."""
        name = self._new_name("level")
        entries.write.bucketBy(self._state["buckets"], "prefix").sortBy(
            "prefix"
        ).saveAsTable(
            name,
            format="parquet",
            path=f"{self._folder.uri}/{name}",
            compression="zstd",
        )
        self._spark.sql(f"DROP TABLE {name}")
        return name

    def _level(self, name: str) -> DataFrame:
        self._spark.sql(
            f"CREATE TABLE {name} ({_LEVEL}, suffixes long) USING parquet CLUSTERED BY (prefix) "
            f"SORTED BY (prefix) INTO {self._state['buckets']} BUCKETS LOCATION {{folder}}",
            folder=f"{self._folder.uri}/{name}",
        )
        level_df = self._spark.table(name)
        self._spark.sql(f"DROP TABLE {name}")
        return level_df


def _sample_suffixes(
    match_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, 8 * _WINDOW_BATCH_SIZE):
        records = []
        for row_index, text in enumerate(batch["text"].to_pylist()):
            for start, stop, suffix_start in _iter_contexts(text, match_bytes):
                prefix = text[suffix_start : suffix_start + PREFIX_BYTES]
                context_hash = xxhash.xxh3_128_digest(text[start:stop])
                records.append(
                    (
                        row_index,
                        prefix,
                        start,
                        stop - start,
                        suffix_start - start,
                        context_hash,
                    )
                )
                if len(records) == _WINDOW_BATCH_SIZE:
                    yield _suffix_rows(batch, records)
                    records = []
        if records:
            yield _suffix_rows(batch, records)


def _suffix_rows(documents: pa.RecordBatch, records: list[tuple]) -> pa.RecordBatch:
    row_indices, prefixes, starts, lengths, anchors, context_hashes = zip(*records)
    doc_metadata = documents.drop_columns("text").take(pa.array(row_indices))
    return pa.record_batch(
        {
            "prefix": pa.array(prefixes),
            **dict(zip(doc_metadata.column_names, doc_metadata.columns)),
            "start": pa.array(starts, pa.int32()),
            "length": pa.array(lengths, pa.int32()),
            "anchor": pa.array(anchors, pa.int32()),
            "context_hash": pa.array(context_hashes),
        }
    )


def _iter_contexts(text: bytes, match_bytes: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, stop, suffix_start)`` for each run of windows with the same minimizer."""
    suffixes_per_window = match_bytes - PREFIX_BYTES + 1
    num_windows = len(text) - match_bytes + 1
    for base in range(0, num_windows, _WINDOW_BATCH_SIZE):
        num_suffixes = (
            min(_WINDOW_BATCH_SIZE, num_windows - base) + suffixes_per_window - 1
        )
        leading_bytes = np.ndarray(num_suffixes, "<i8", text, offset=base, strides=1)
        # Pack a hash of each suffix's first eight bytes into the high bits and its position into
        # the low bits, so ties resolve to the leftmost suffix.
        minimizers = (leading_bytes * 0x2545F4914F6CDD1D & -1 << 24) | np.arange(
            num_suffixes
        )
        covered = 1
        while step := min(covered, suffixes_per_window - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        boundaries = (np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist()
        starts = [0, *boundaries]
        stops = [*boundaries, len(minimizers)]
        for start, stop, minimizer in zip(starts, stops, minimizers[starts].tolist()):
            yield base + start, base + stop + match_bytes - 1, base + minimizer % (
                1 << 24
            )
