"""Byte-level byte-pair encoding (BPE) and decoding, implemented as a binary tree reduction.

Encodings form a monoid: two adjacent encodings are combined by re-encoding a window of tokens
around their boundary. A token sequence is the encoding of its bytes if and only if every adjacent
token pair is the encoding of its own bytes, because the first merge across a boundary would also
occur in that pair alone. So once re-encoding leaves a window's first and last tokens unchanged,
every adjacent pair comes from a valid encoding, and no token outside the window can change.
"""

from __future__ import annotations

import base64
import math
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from stormstock.llm.byte_merges import PieceMergeCache
from stormstock.llm.workers import WorkerSingleton

# Standard pre-tokenization pattern for byte-level BPE. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PIECE_BATCH_SIZE = 200_000
_FIRST_REACH = 4


class BytePairCodec:
    """BPE column functions for a vocabulary file of base64-encoded tokens and their ranks.

    Null texts and null ID lists are treated as empty. There are no special tokens. Decoding an
    out-of-vocabulary ID raises an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks_file: str,
        pattern: str = SPLIT_PATTERN,
        leaf_bytes: int = 1024,
    ):
        self._coder = WorkerSingleton(
            spark,
            lambda ranks: TreeCoder(ranks, pattern, leaf_bytes),
            read_ranks(ranks_file),
        )

    def encode(self, text: Column) -> Column:
        """Encode a text column into token IDs."""

        @arrow_udf("array<int>")
        def encode_udf(texts: pa.Array) -> pa.Array:
            return self._encoded(texts)

        return encode_udf(text.cast("binary"))

    def decode(self, ids: Column) -> Column:
        """Decode a column of token IDs into bytes."""

        @arrow_udf("binary")
        def decode_udf(id_lists: pa.Array) -> pa.Array:
            return self._decoded(id_lists)

        return decode_udf(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text in one UDF call, returning a struct of ``ids`` and ``decoded``."""

        @arrow_udf("ids array<int>, decoded binary")
        def round_trip_udf(texts: pa.Array) -> pa.Array:
            ids = self._encoded(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decoded(ids)], ["ids", "decoded"]
            )

        return round_trip_udf(text.cast("binary"))

    def _encoded(self, texts: pa.Array) -> pa.Array:
        coder = self._coder.get()
        ids = array("i")
        offsets = array("i", [0])
        for row_ids in coder.encode_all(
            (t.as_py() or b"").decode(errors="replace") for t in texts
        ):
            ids += row_ids
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(_to_arrow(offsets), _to_arrow(ids))

    def _decoded(self, id_lists: pa.Array) -> pa.Array:
        coder = self._coder.get()
        data = bytearray()
        offsets = array("i", [0])
        for ids in id_lists:
            data += coder.decode(
                np.from_dlpack(ids.values).tolist() if ids.values else []
            )
            offsets.append(len(data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.binary(), len(id_lists), buffers)


def _to_arrow(values: array) -> pa.Array:
    return pa.Array.from_buffers(pa.int32(), len(values), [None, pa.py_buffer(values)])


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping. A rank is both the token's ID and its merge priority."""
    lines = Path(ranks_file).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


class TreeCoder:
    """BPE encoder and decoder that runs a separate tree reduction for each text."""

    def __init__(self, ranks: dict[bytes, int], pattern: str, leaf_bytes: int):
        self._ranks = ranks
        self._token_of = {rank: token for token, rank in ranks.items()}.__getitem__
        self._split = regex.compile(pattern).findall
        self._leaf = max(1, leaf_bytes)
        self._merged = PieceMergeCache(ranks)

    def encode(self, text: str) -> array:
        """Encode text into token IDs, equivalent to running BPE on each regex match separately."""
        return self._reduced(self._pieces(text))

    def encode_all(self, texts: Iterable[str]) -> Iterator[array]:
        """Encode many texts, merging their pieces in vectorized batches for speed."""
        pretokenized = map(self._pieces, texts)
        for first in pretokenized:
            batch, count = [first], len(first)
            while (
                count < _PIECE_BATCH_SIZE
                and (pieces := next(pretokenized, None)) is not None
            ):
                batch.append(pieces)
                count += len(pieces)
            self._merged.prepare(chain.from_iterable(batch))
            yield from map(self._reduced, batch)

    def _pieces(self, text: str) -> list[bytes]:
        return list(map(str.encode, self._split(text, concurrent=False)))

    def _reduced(self, pieces: list[bytes]) -> array:
        data = b"".join(pieces)
        ends = list(accumulate(map(len, pieces)))

        def encode_span(start: int, stop: int) -> array:
            first = bisect_right(ends, start)
            last = bisect_left(ends, stop)
            if first == last:
                return array("i", self._merged[data[start:stop]])
            parts = pieces[first : last + 1]
            parts[0], parts[-1] = data[start : ends[first]], data[ends[last - 1] : stop]
            return array("i", b"".join(map(self._merged.__getitem__, parts)))

        def combine(left: array, boundary: int, right: array) -> array:
            radius = _FIRST_REACH
            while True:
                before, after = left[-radius:], right[:radius]
                window = encode_span(
                    boundary - self._size(before), boundary + self._size(after)
                )
                left_is_stable = radius >= len(left) or window[0] == before[0]
                right_is_stable = radius >= len(right) or window[-1] == after[-1]
                if left_is_stable and right_is_stable:
                    return left[:-radius] + window + right[radius:]
                radius *= 2

        def tree_reduce(start: int, stop: int) -> array:
            num_leaves = math.ceil((stop - start) / self._leaf)
            if num_leaves == 1:
                return encode_span(start, stop)
            middle = start + num_leaves // 2 * self._leaf
            return combine(
                tree_reduce(start, middle), middle, tree_reduce(middle, stop)
            )

        return tree_reduce(0, len(data)) if data else array("i")

    def decode(self, ids: Sequence[int]) -> bytes:
        """Decode token IDs into bytes by recursively decoding and concatenating both halves."""
        if len(ids) <= self._leaf:
            return b"".join(map(self._token_of, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _size(self, ids: Sequence[int]) -> int:
        return sum(map(len, map(self._token_of, ids)))
