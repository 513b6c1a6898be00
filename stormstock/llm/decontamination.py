"""Detect benchmark contamination in documents using approximate string matching.

By the q-gram lemma, a passage of m characters shares at least m + 1 - q(k + 1) q-grams with any
text within edit distance k, and these lie on k + 1 adjacent diagonals. Shared q-grams are
therefore counted in overlapping bands of diagonals, and only the bands that reach this threshold
are aligned. The filter has no false negatives (Rasmussen, Stoye and Myers, 2006).

Items are indexed in full. The threshold is applied to an item's passages, to measure how much of
it has leaked, and to a sliding window, to detect excerpts that start at any offset.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, octet_length, xxhash64, zeroifnull

from stormstock.llm.columns import document_key, text_bytes, unique_column_name
from stormstock.llm.workers import WorkerSingleton, sliced
from stormstock.scale.ordered import OrderedGroups, sum_before
from stormstock.scale.staging import (
    broadcast_if_small,
    checkpoint,
    checkpoint_with_aggregate,
)

_LEAKS = (
    "document struct<doc_id: long, text_hash: long>, item_id long, "
    "item_passages long, found_passages long, edits long"
)
_SCAN_CHARS = 1 << 18
_SCAN_HITS = 1 << 21
_ALIGNMENT_BATCH_SIZE = 4096
# Padding between documents. It is not a valid code point, so it never matches a passage.
_GAP = 0xFFFFFFFF


@dataclass(frozen=True)
class LeakRules:
    """Configuration for leak detection."""

    # Longer items are split into equal passages, and matching any one counts as a leak. If a whole
    # item is within its edit budget, at least one of its passages is within its own.
    passage_chars: int = 160
    edit_percent: int = 10
    q: int = 7
    # Bytes of benchmark text to search for in each pass over the documents.
    block_bytes: int = 2_000_000
    # Matching this many consecutive characters, at any offset of an item, also counts as a leak.
    window_chars: int = 80

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        """Return the edits allowed per passage: ``edit_percent``, capped so one q-gram survives."""
        return np.minimum(lengths * self.edit_percent // 100, lengths // self.q - 1)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    A document matches if it contains one of the item's passages, or any ``window_chars``
    consecutive characters of it, within the edit budget. Each row has the total ``item_passages``,
    the number of ``found_passages`` and the summed ``edits`` of their best alignments. If no
    complete passage matches, ``edits`` is the edit distance of the best window.

    Case and whitespace are normalised before matching. Null items and items shorter than q
    characters never match. Duplicate items count once.
    """
    return (
        _scan_for_leaks(docs, benchmark, rules)
        .select("document.doc_id", "*")
        .drop("document")
    )


def drop_leaked(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the documents that have no match in ``find_leaks``."""
    key = unique_column_name(docs, "_leaked")
    leaked = (
        _scan_for_leaks(docs, benchmark, rules)
        .select(col("document").alias(key))
        .distinct()
    )
    return docs.join(
        broadcast_if_small(leaked), document_key() == col(key), "left_anti"
    )


def _scan_for_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> DataFrame:
    """Scan the documents once per benchmark block, without shuffling them."""
    items = benchmark.select(
        col("item_id").cast("long"), text_bytes().alias("text")
    ).distinct()
    keyed_items = items.withColumns(
        {"all": lit(0), "place": xxhash64("item_id", "text")}
    )
    with_offsets = OrderedGroups.of(keyed_items, ["all"], ["place"]).with_aggregates(
        before=sum_before(octet_length("text") + 1)
    )
    blocks = with_offsets.rows.withColumn(
        "block", floor(col("before") / rules.block_bytes)
    )
    blocks, last_block = checkpoint_with_aggregate(blocks, zeroifnull(F.max("block")))
    texts = docs.select(document_key().alias("document"), text_bytes().alias("text"))

    def scan_block(block_id: int) -> DataFrame:
        rows = blocks.filter(col("block") == block_id).collect()
        block_items = [(row.item_id, bytes(row.text)) for row in rows]
        index = WorkerSingleton(
            docs.sparkSession, lambda items: _ItemIndex(items, rules), block_items
        )
        return checkpoint(
            texts.mapInArrow(lambda batches: index.get().leaks(batches), _LEAKS)
        )

    return reduce(lambda acc, df: acc.union(df), map(scan_block, range(last_block + 1)))


def _code_points(text: bytes) -> np.ndarray:
    normalised = " ".join(text.decode(errors="replace").casefold().split())
    return np.frombuffer(normalised.encode("utf-32-le"), "<u4")


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    values = np.repeat(starts + sizes - np.cumsum(sizes), sizes)
    values += np.arange(len(values))
    return values


class _ItemIndex:
    """A block of concatenated benchmark items with a hash index of their q-gram positions."""

    def __init__(self, items: list[tuple[int | None, bytes]], rules: LeakRules):
        self.q, self.window = rules.q, rules.window_chars
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.int64())
        texts = [_code_points(text) for _, text in items]
        sizes = np.array([len(text) for text in texts], np.int64)
        self.item_ends = np.cumsum(sizes)
        self.item_starts = self.item_ends - sizes
        splits = [
            (
                np.array_split(text, math.ceil(len(text) / rules.passage_chars))
                if len(text)
                else []
            )
            for text in texts
        ]
        self.items = np.array(
            [i for i, passages in enumerate(splits) for _ in passages], np.int64
        )
        self.lengths = np.array(
            [len(passage) for item in splits for passage in item], np.int64
        )
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.item_passages = np.bincount(
            self.items[self.lengths >= self.q], minlength=len(items)
        )
        self.budgets = rules.budgets(self.lengths)
        self.needed = self.lengths + 1 - self.q * (self.budgets + 1)
        self.window_budget = int(rules.budgets(self.window))
        self.window_needed = self.window + 1 - self.q * (self.window_budget + 1)
        self.item_needed = np.full(len(items), self.window_needed)
        np.minimum.at(self.item_needed, self.items, self.needed)

        # A band is two adjacent strips of diagonals. Alignment adds one strip on each side, so it
        # reads at most ``reach`` characters of text.
        self.strip = max(1, self.window_budget, int(self.budgets.max(initial=0)))
        self.reach = max(rules.passage_chars, self.window) + 4 * self.strip
        self.chars = np.concatenate([*texts, np.zeros(self.reach, np.uint32)])
        self.slot_bits = min(24, (16 * len(self.chars)).bit_length())
        item_idx = np.repeat(np.arange(len(items)), sizes)
        positions = np.flatnonzero(
            np.arange(len(item_idx)) + self.q <= self.item_ends[item_idx]
        )
        slots = self._slots(self.chars)[positions]
        self.positions = positions[np.argsort(slots)]
        self.owners = item_idx[self.positions]
        self.slot_sizes = np.bincount(slots, minlength=1 << self.slot_bits).astype(
            np.int32
        )
        self.slot_ends = np.cumsum(self.slot_sizes, dtype=np.int32)
        self.slot_used = self.slot_sizes > 0

    def leaks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the matches in batches of documents, using the ``_LEAKS`` schema."""
        gap = np.full(self.reach, _GAP, np.uint32)
        for batch in sliced(batches, _SCAN_CHARS // 2):
            texts = [_code_points(text) for text in batch["text"].to_pylist()]
            buffer = np.concatenate(
                [gap, *[part for text in texts for part in (text, gap)]]
            )
            if matches := self._found(
                buffer, np.cumsum([self.reach + len(text) for text in texts])
            ):
                doc_idx, item_idx = np.divmod(list(matches), len(self.item_ids))
                yield pa.record_batch(
                    {
                        "document": batch["document"].take(doc_idx),
                        "item_id": self.item_ids.take(item_idx),
                        "item_passages": self.item_passages[item_idx],
                        "found_passages": [
                            passage_count for passage_count, _ in matches.values()
                        ],
                        "edits": [edits for _, edits in matches.values()],
                    }
                )

    def _found(
        self, text: np.ndarray, doc_ends: np.ndarray
    ) -> dict[int, tuple[int, int]]:
        """Map each matching (document, item) pair to its passage count and edit distance."""

        def encode_pairs(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
            item_idx = np.searchsorted(self.item_ends, positions, "right")
            return (
                np.searchsorted(doc_ends, offsets, "right") * len(self.item_ids)
                + item_idx
            )

        passage_edits: dict[int, dict[int, int]] = {}
        window_edits: dict[int, int] = {}
        for diagonals, positions in self._candidates(text, 0, len(text)):
            offsets, passages = self._full_passages(diagonals, positions)
            edits = self._edits(
                text, offsets, self.starts[passages], self.lengths[passages]
            )
            aligned = np.column_stack(
                [encode_pairs(offsets, self.starts[passages]), passages, edits]
            )
            for pair, passage, distance in aligned[
                edits <= self.budgets[passages]
            ].tolist():
                best = passage_edits.setdefault(pair, {})
                best[passage] = min(distance, best.get(passage, distance))

            offsets, starts = self._full_windows(diagonals, positions)
            is_unmatched = ~np.isin(encode_pairs(offsets, starts), list(passage_edits))
            offsets, starts = offsets[is_unmatched], starts[is_unmatched]
            edits = self._edits(
                text, offsets, starts, np.full(len(starts), self.window)
            )
            aligned = np.column_stack([encode_pairs(offsets, starts), edits])
            for pair, distance in aligned[edits <= self.window_budget].tolist():
                window_edits[pair] = min(distance, window_edits.get(pair, distance))
        totals = {
            pair: (len(best), sum(best.values()))
            for pair, best in passage_edits.items()
        }
        return {pair: (0, distance) for pair, distance in window_edits.items()} | totals

    def _slots(self, text: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position to a table slot. Collisions only add candidates."""
        count = max(0, len(text) - self.q + 1)
        hashes = np.zeros(count, np.uint32)
        for shift in range(self.q):
            hashes += text[shift : shift + count]
            hashes *= np.uint32(0x9E3779B1)
        return (hashes >> np.uint32(32 - self.slot_bits)).astype(np.intp)

    def _candidates(
        self, text: np.ndarray, start: int, stop: int
    ) -> Iterator[list[np.ndarray]]:
        """Yield the q-gram hits in the candidate bands of ``text[start:stop]``.

        Ranges with too many characters or hits are recursively split in half to bound memory use.
        """
        can_split = stop - start > 4 * self.reach
        if not can_split or stop - start <= _SCAN_CHARS:
            slots = self._slots(text[start:stop])
            offsets = np.flatnonzero(
                self.slot_used[slots] & (text[start:][: len(slots)] != _GAP)
            )
            slots = slots[offsets]
            if not can_split or self.slot_sizes[slots].sum() <= _SCAN_HITS:
                yield self._full_bands(offsets + start, slots, stop)
                return
        middle = (start + stop) // 2
        yield from self._candidates(text, start, middle + self.reach)
        yield from self._candidates(text, middle, stop)

    def _full_bands(
        self, offsets: np.ndarray, slots: np.ndarray, stop: int
    ) -> list[np.ndarray]:
        """Return the sorted, deduplicated q-gram hits in bands that reach the threshold.

        Each hit is identified by its band's first diagonal and its position in the indexed items.
        """
        sizes = self.slot_sizes[slots]
        span = len(self.chars)
        hits = _concat_ranges(self.slot_ends[slots] - sizes, sizes)
        positions = self.positions[hits]
        strip_count = (stop + span) // self.strip + 2
        keys = self.owners[hits] * strip_count
        keys += (np.repeat(offsets + span, sizes) - positions) // self.strip
        bands, counts = np.unique(keys, return_counts=True)
        counts[:-1] += counts[1:] * (np.diff(bands) == 1)
        bands = bands[counts >= self.item_needed[bands // strip_count]]

        # Prefilter on the low bits of the keys, which rejects most q-grams faster than a search.
        prefilter = np.zeros(1 << 16, bool)
        prefilter[np.append(bands, bands + 1).astype(np.uint16)] = True
        passed = np.flatnonzero(prefilter[keys.astype(np.uint16)])
        keys = np.append(keys[passed], keys[passed] - 1)
        positions = np.tile(positions[passed], 2)
        codes = np.sort((keys % strip_count * span + positions)[np.isin(keys, bands)])
        strip_idx, positions = np.divmod(codes[np.diff(codes, prepend=-1) > 0], span)
        return [strip_idx * self.strip - span, positions]

    def _full_passages(
        self, diagonals: np.ndarray, positions: np.ndarray
    ) -> list[np.ndarray]:
        """Return the text offsets and indices of passages with enough hits in one band to align."""
        passages = np.searchsorted(self.starts, positions, "right") - 1
        first_hits = np.flatnonzero(
            np.diff([diagonals, passages], prepend=-1).any(axis=0)
        )
        first_hits = first_hits[
            np.diff(first_hits, append=len(passages))
            >= self.needed[passages[first_hits]]
        ]
        return [
            diagonals[first_hits] - self.strip + self.starts[passages[first_hits]],
            passages[first_hits],
        ]

    def _full_windows(
        self, diagonals: np.ndarray, positions: np.ndarray
    ) -> list[np.ndarray]:
        """Return the text offsets and starts of windows with enough hits in one band to align.

        Each hit generates the windows in which it is the first hit of its band. These must include
        the hit that reaches the threshold, and lie within the item.
        """
        first_hits = np.arange(len(positions) - self.window_needed + 1)
        first_hits = first_hits[
            diagonals[first_hits] == diagonals[first_hits + self.window_needed - 1]
        ]
        item_idx = np.searchsorted(self.item_ends, positions[first_hits], "right")
        has_prev_hit = (first_hits > 0) & (
            diagonals[first_hits - 1] == diagonals[first_hits]
        )
        min_starts = (
            positions[first_hits + self.window_needed - 1] + self.q - self.window
        )
        min_starts = np.maximum(
            min_starts, np.where(has_prev_hit, positions[first_hits - 1] + 1, 0)
        )
        min_starts = np.maximum(min_starts, self.item_starts[item_idx])
        max_starts = np.minimum(
            positions[first_hits], self.item_ends[item_idx] - self.window
        )
        sizes = np.maximum(max_starts - min_starts + 1, 0)
        starts = _concat_ranges(min_starts, sizes)
        return [np.repeat(diagonals[first_hits], sizes) - self.strip + starts, starts]

    def _edits(
        self,
        text: np.ndarray,
        offsets: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        edits = np.zeros(len(offsets), np.int64)
        for batch_start in range(0, len(offsets), _ALIGNMENT_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _ALIGNMENT_BATCH_SIZE)
            edits[batch] = self._banded_edits(
                text, offsets[batch], starts[batch], lengths[batch]
            )
        return edits

    def _banded_edits(
        self,
        text: np.ndarray,
        offsets: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Compute the banded edit distance between item substrings and the text at ``offsets``."""
        width = 4 * self.strip
        segments = text[np.arange(lengths.max() + width)[:, None] + offsets]
        steps = np.arange(width, dtype=np.int16)[:, None]
        costs = np.zeros((width, len(offsets)), np.int16)
        edits = np.zeros(len(offsets), np.int64)
        for row in range(lengths.max()):
            next_costs = costs + (
                segments[row : row + width] != self.chars[starts + row]
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - steps) + steps
            is_last_row = lengths == row + 1
            if is_last_row.any():
                edits[is_last_row] = costs[:, is_last_row].min(axis=0)
        return edits
