"""Apply BPE merges to pre-tokenized pieces, lowest rank first and leftmost first on ties."""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import filterfalse

import numpy as np

_NO_MERGE = 2**31 - 1
_SHORT_BYTES = 32
_PIECE_CACHE_SIZE = 300_000


class PieceMergeCache(dict):
    """Maps any piece to its packed 32-bit token IDs. Short pieces can be precomputed in batches."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._ranks = ranks
        merges = (
            (ranks[token[:pos]] << 32 | ranks[token[pos:]], rank)
            for token, rank in ranks.items()
            for pos in range(1, len(token))
            if token[:pos] in ranks and token[pos:] in ranks
        )
        merge_table = np.fromiter(merges, (np.int64, 2))
        self._pairs, self._pair_ranks = merge_table[
            merge_table[:, 0].argsort()
        ].T.copy()
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._first_ranks = self._rank_of(self._byte_ids[:, None], self._byte_ids)

    def prepare(self, pieces: Iterable[bytes]) -> None:
        """Encode and cache any short pieces that are not already cached."""
        if len(self) > _PIECE_CACHE_SIZE:
            self.clear()
        by_size = defaultdict(list)
        for piece in filterfalse(self.__contains__, set(pieces)):
            by_size[len(piece)].append(piece)
        self.update(self._in_step(by_size))

    def _in_step(
        self, by_size: dict[int, list[bytes]]
    ) -> Iterator[tuple[bytes, bytes]]:
        """Encode pieces in vectorized rounds of one merge each, by descending token count."""
        pieces = np.empty(0, object)
        ids = ranks = np.empty((0, _SHORT_BYTES), np.int32)
        for size in range(_SHORT_BYTES, 0, -1):
            new_bytes = np.frombuffer(b"".join(by_size[size]), np.uint8).reshape(
                -1, size
            )
            pieces = np.append(pieces, np.array(by_size[size], object))
            ids = np.vstack([ids, self._byte_ids[new_bytes]])
            ranks = np.vstack(
                [ranks, self._first_ranks[new_bytes, np.roll(new_bytes, -1, axis=1)]]
            )
            ranks[:, -1] = _NO_MERGE
            pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(pos)), pos]
            done = merged_ids == _NO_MERGE
            yield from zip(
                pieces[done], ids[done].view(f"V{4 * size}").ravel().tolist()
            )

            keep_mask = (np.arange(size) != pos[:, None] + 1) & ~done[:, None]
            pieces, pos, merged_ids = pieces[~done], pos[~done], merged_ids[~done]
            ids, ranks = (
                matrix[keep_mask].reshape(len(pos), size - 1) for matrix in (ids, ranks)
            )
            rows = np.arange(len(pos))
            ids[rows, pos] = merged_ids
            ranks[rows, pos - 1] = self._rank_of(ids[rows, pos - 1], merged_ids)
            ranks[rows, pos] = self._rank_of(
                merged_ids, ids[rows, np.minimum(pos + 1, size - 2)]
            )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs[:-1], pairs)
        ranks = np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_MERGE
        )
        return ranks.astype(np.int32)

    def __missing__(self, piece: bytes) -> bytes:
        """Encode a single piece of any length using a min-heap of candidate merges."""
        get_rank, size = self._ranks.get, len(piece)
        # ends[i] is the end of the token starting at byte i, or 0 if no token starts there.
        # starts[i] is the start of the preceding token.
        ends = list(range(1, size + 1))
        starts = list(range(-1, size))
        heap = [
            (get_rank(piece[i : i + 2], _NO_MERGE), i, i + 2) for i in range(size - 1)
        ]
        heapify(heap)
        while heap and heap[0][0] != _NO_MERGE:
            _, start, stop = heappop(heap)
            middle = ends[start]
            if 0 < middle < stop and ends[middle] == stop:
                ends[start], ends[middle], starts[stop] = stop, 0, start
                if (
                    start
                    and (rank := get_rank(piece[starts[start] : stop])) is not None
                ):
                    heappush(heap, (rank, starts[start], stop))
                if (
                    stop < size
                    and (rank := get_rank(piece[start : ends[stop]])) is not None
                ):
                    heappush(heap, (rank, start, ends[stop]))
        ids = [
            self._ranks[piece[start:stop]] for start, stop in enumerate(ends) if stop
        ]
        return array("i", ids).tobytes()
