"""Exact substring deduplication: remove long substrings that occur more than once in a corpus.

The suffix index provides candidate suffixes that share a prefix. A duplicate window always falls
within the contexts of two such suffixes, at the same offset before each. This module verifies the
candidates to find the exact duplicate windows and removes them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from stormstock.llm.columns import digest, document_key, let, text_bytes, with_lookup
from stormstock.llm.suffix_index import PREFIX_BYTES, SuffixIndex
from stormstock.llm.workers import assign_bucket
from stormstock.scale.staging import (
    StagedTable,
    broadcast_if_small,
    checkpoint,
    checkpoint_with_aggregate,
    with_pushdown_barrier,
)
from stormstock.session import SLICE_ROWS, new_output_path

_SPANS = "document struct<doc_id: long, text_hash: long>, start int, stop int"
# Approximate size of one context, measured in ordinary rows.
_ROWS_PER_CONTEXT = 10


def remove_repeats(
    docs: DataFrame, match_bytes: int = 400, batches: int = 4
) -> DataFrame:
    """Index the documents, then run ``cut_repeats``. The batch count does not affect the result."""
    index = SuffixIndex(
        docs.sparkSession, new_output_path(docs.sparkSession, "suffixes"), match_bytes
    )
    index.add(docs, batches)
    return cut_repeats(docs, index)


def cut_repeats(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``. ``docs`` must be exactly the indexed documents.

    A byte is removed if it lies in a substring of the index's match length that also occurs at any
    other position, including in the same document, overlapping itself, or in a duplicate row. All
    occurrences are removed, including the first. Texts shorter than the match length are unchanged.
    Spans are the maximal removed ranges, given as ``start`` and ``stop`` UTF-8 byte offsets, so the
    remaining bytes may end in the middle of a character.
    """
    matches = StagedTable.of(
        index.matches().withColumn("prefix", xxhash64("prefix")).drop("batch", "row"),
        "matches",
    )
    location = struct("document", "start", "length", "anchor")
    contexts = StagedTable.of(
        matches.rows.groupBy("prefix", "context_hash").agg(
            F.min(location).alias("place"), count("*").alias("copies")
        ),
        "contexts",
    )
    duplicate_hashes = contexts.rows.filter(col("copies") > 1).select("context_hash")
    full_spans = matches.rows.join(
        broadcast_if_small(duplicate_hashes), "context_hash", "left_semi"
    ).select("document", "start", (col("start") + col("length")).alias("stop"))
    partial_spans = _find_shared_windows(
        docs, contexts.rows.select("prefix", "place.*"), index.match_bytes
    )
    result = with_lookup(
        docs,
        document_key(),
        _merge_spans(full_spans.union(partial_spans)),
        _remove_spans,
    )
    matches.discard()
    contexts.discard()
    return result


def _find_shared_windows(
    docs: DataFrame, contexts: DataFrame, match_bytes: int
) -> DataFrame:
    """For each distinct context, return the span of the windows it shares with other contexts."""
    spark = docs.sparkSession
    bucket_limit = max(2, SLICE_ROWS.of(spark) // _ROWS_PER_CONTEXT)
    group_size = col("count")
    groups, (total_contexts, max_group_size) = checkpoint_with_aggregate(
        contexts.groupBy("prefix").count().filter(group_size > 1),
        array(zeroifnull(F.sum(group_size)), zeroifnull(F.max(group_size))),
    )
    candidates = _with_bytes(docs, contexts.join(broadcast_if_small(groups), "prefix"))

    def compare_in_buckets(df: DataFrame) -> DataFrame:
        buckets = df.groupBy(
            assign_bucket(spark, col("prefix"), total_contexts, bucket_limit)
        )
        return buckets.applyInArrow(
            lambda bucket: _compared(bucket, match_bytes), _SPANS
        )

    if max_group_size <= bucket_limit:
        return compare_in_buckets(candidates)
    candidates = checkpoint(candidates)
    skewed_spans = _compare_by_window(
        candidates.filter(group_size > bucket_limit), match_bytes
    )
    return compare_in_buckets(candidates.filter(group_size <= bucket_limit)).union(
        skewed_spans
    )


def _with_bytes(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """Return the contexts with their ``bytes``, extracted in a single pass over the texts.

    The output is deduplicated; otherwise every copy of a duplicate row would land in one task.
    """
    contexts_by_doc = contexts.groupBy("document").agg(
        collect_list(struct("prefix", "count", "start", "length", "anchor"))
    )
    texts = docs.select(document_key().alias("document"), text_bytes().alias("text"))
    texts = with_pushdown_barrier(texts, "document", "text")
    context_bytes = substr("text", col("start") + 1, col("length")).alias("bytes")
    return (
        with_lookup(
            texts, col("document"), contexts_by_doc, lambda matched: {"wanted": matched}
        )
        .select("document", "text", inline("wanted"))
        .select("document", "prefix", "count", "start", "anchor", context_bytes)
        .distinct()
    )


def _compared(bucket: pa.Table, match_bytes: int) -> pa.Table:
    """Find duplicate spans in a bucket by sorting the bytes after and before each context's anchor.

    Two contexts share the window starting n bytes before the anchor if they match for n bytes
    backwards and for the rest of the window forwards. All windows in a context overlap, so its
    duplicate windows form a single span.
    """
    texts = bucket["bytes"].to_pylist()
    anchors = bucket["anchor"].to_numpy()
    suffix_lengths = np.array(list(map(len, texts))) - anchors
    forwards = _SortedStrings(
        [text[pos:] for text, pos in zip(texts, anchors)], match_bytes
    )
    backwards = _SortedStrings(
        [text[:pos][::-1] for text, pos in zip(texts, anchors)], match_bytes
    )
    min_offsets, max_offsets = np.full((2, len(texts)), -1, np.int32)
    for offset in range(match_bytes - PREFIX_BYTES + 1):
        rows = np.flatnonzero(
            (anchors >= offset) & (suffix_lengths >= match_bytes - offset)
        )
        window_keys = backwards.runs(rows, offset) << 32 | forwards.runs(
            rows, match_bytes - offset
        )
        _, inverse, counts = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        rows = rows[counts[inverse] > 1]
        min_offsets[rows[min_offsets[rows] < 0]] = max_offsets[rows] = offset
    suffix_starts = bucket["start"].to_numpy() + anchors
    spans = {
        "document": bucket["document"].cast(
            pa.struct({"doc_id": "i8", "text_hash": "i8"})
        ),
        "start": suffix_starts - max_offsets,
        "stop": suffix_starts - min_offsets + match_bytes,
    }
    return pa.table(spans).filter(min_offsets >= 0)


class _SortedStrings:
    """Sort ranks and longest common prefix (LCP) array for padded byte strings."""

    def __init__(self, strings: list[bytes], width: int):
        padded = np.array(strings, f"S{width}")
        order = np.argsort(padded)
        self._ranks = np.argsort(order)
        sorted_bytes = padded[order].view(np.uint8).reshape(-1, width)
        differs = sorted_bytes[1:] != sorted_bytes[:-1]
        self._common = np.append(
            0, np.where(differs.any(axis=1), differs.argmax(axis=1), width)
        )

    def runs(self, rows: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return a group id per row, shared by strings with the same prefix of the given length."""
        return np.cumsum(self._common < prefix_length)[self._ranks[rows]]


def _compare_by_window(contexts: DataFrame, match_bytes: int) -> DataFrame:
    """Compare contexts by window hash, for skewed prefixes with too many contexts for one task."""
    offsets = sequence(lit(0), length("bytes") - match_bytes)
    windows = contexts.withColumn("offset", explode(offsets)).select(
        "document",
        col("start").alias("context"),
        (col("start") + col("offset")).alias("start"),
        digest(substr("bytes", col("offset") + 1, lit(match_bytes))).alias("window"),
    )
    duplicates = (
        windows.groupBy("window").count().filter(col("count") > 1).select("window")
    )
    return (
        windows.join(broadcast_if_small(duplicates), "window", "left_semi")
        .groupBy("document", "context")
        .agg(
            F.min("start").alias("start"), (F.max("start") + match_bytes).alias("stop")
        )
        .drop("context")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per document."""
    doc_window = Window.partitionBy("document").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("after_gap", col("start") > prev_max_stop)
        .withColumn("run", count_if("after_gap").over(doc_window))
        .groupBy("document", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("document")
        .agg(sort_array(collect_list(struct("start", "stop"))))
    )


def _remove_spans(spans: Column) -> dict[str, Column]:
    def extract_remaining_bytes(text: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], length(text))
        gaps = zip_with(
            starts, stops, lambda pos, stop: substr(text, pos + 1, stop - pos)
        )
        # array_join only accepts strings. The casts preserve every byte, even invalid UTF-8.
        return array_join(gaps.cast("array<string>"), "").cast("binary")

    return {
        "removed_spans": coalesce(spans, array()),
        "kept_bytes": when(spans.isNull(), text_bytes()).otherwise(
            let(text_bytes(), extract_remaining_bytes)
        ),
    }
