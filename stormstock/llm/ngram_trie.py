"""File format for one n-gram shard: a trie whose levels are Elias-Fano sequences.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets"
(2017). Each level stores a pointer from each parent to its first child, and the children's word
ids. Word ids are offset by the last value stored for the preceding parents, making the level one
monotone sequence. A word is found by a successor search relative to its context's base value.
Lookups are vectorised and read directly from the memory-mapped file.

N-gram arrays have one column per n-gram and one row per word position.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from stormstock.sources.task_files import new_file, open_file

# Probabilities are quantised to 64 steps per power of ten, keeping the relative error within 2%.
_CODE_BITS = 10
_STEPS_PER_DECADE = 64
ZERO_CODE = (1 << _CODE_BITS) - 1
ONE_CODE = 0
PROBABILITY_OF_CODE = np.append(
    10.0 ** (-np.arange(ZERO_CODE) / _STEPS_PER_DECADE), 0.0
)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise positive probabilities to log-scale integer codes."""
    steps = np.rint(-_STEPS_PER_DECADE * np.log10(probabilities))
    return np.minimum(steps, ZERO_CODE - 1).astype(np.int64)


def write_arrays(uri: str, arrays: Sequence[np.ndarray]) -> None:
    """Write int64 arrays to one file: the array count, their lengths, then their values."""
    with new_file(uri) as file:
        for values in ([len(arrays), *map(len, arrays)], *arrays):
            file.write(np.ascontiguousarray(values, "<i8").tobytes())


def mmap_arrays(uri: str) -> list[np.ndarray]:
    """Return memory-mapped views of the arrays written by ``write_arrays``."""
    with open_file(uri) as file:
        data = np.frombuffer(file.read_buffer(), "<i8")
    lengths = data[1 : 1 + data[0]]
    return np.split(data[1 + len(lengths) :], np.cumsum(lengths)[:-1])


def write_trie(
    uri: str, ngrams: np.ndarray, prob_codes: np.ndarray, backoff_codes: np.ndarray
) -> None:
    """Write distinct, sorted n-grams with their probability codes and per-context backoff codes."""
    arrays = [_pack_bits(prob_codes, _CODE_BITS), _pack_bits(backoff_codes, _CODE_BITS)]
    parent_count = 1
    for parents, words in iter_trie_levels(ngrams):
        child_counts = np.bincount(parents, minlength=parent_count)
        is_first_child = np.diff(parents, prepend=-1) != 0
        gaps = np.where(is_first_child, words + 1, np.diff(words, prepend=0))
        arrays += [*EliasFano.encode(child_counts), *EliasFano.encode(gaps)]
        parent_count = len(words)
    write_arrays(uri, arrays)


def look_up(uri: str, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the probability codes and context backoff codes for distinct, sorted n-grams.

    Unknown n-grams get ``ZERO_CODE`` and unknown contexts get ``ONE_CODE``.
    """
    prob_codes, backoff_codes, *sequences = mmap_arrays(uri)
    nodes = np.zeros(1, np.int64)
    for depth, (parents, words) in enumerate(iter_trie_levels(ngrams)):
        pointers = EliasFano(*sequences[4 * depth : 4 * depth + 2])
        values = EliasFano(*sequences[4 * depth + 2 : 4 * depth + 4])
        contexts = nodes[parents]
        active = np.flatnonzero(contexts >= 0)
        start = pointers[contexts[active]]
        stop = pointers[contexts[active] + 1]
        targets = values[start] + words[active] + 1
        indices = np.minimum(values.successors(targets), stop)
        nodes = np.full(len(words), -1)
        nodes[active] = np.where(values[indices] == targets, indices - 1, -1)
    return (
        np.where(nodes >= 0, _unpack_bits(prob_codes, nodes.clip(0)), ZERO_CODE),
        np.where(
            contexts >= 0, _unpack_bits(backoff_codes, contexts.clip(0)), ONE_CODE
        ),
    )


def iter_trie_levels(ngrams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the parent indices and word ids for each trie level of the sorted n-grams."""
    is_new_node = np.arange(ngrams.shape[1]) == 0
    nodes = np.zeros(ngrams.shape[1], np.int64)
    for words in ngrams:
        is_new_node[1:] |= words[1:] != words[:-1]
        node_starts = np.flatnonzero(is_new_node)
        yield nodes[node_starts], words[node_starts]
        nodes = np.cumsum(is_new_node) - 1


class EliasFano:
    """A non-decreasing sequence starting at 0, with packed low bits and unary-coded high bits.

    The select-1 and select-0 indexes over the high bits are built lazily.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self._low, self._width = low, int(low[0])
        self._high = np.unpackbits(high.view(np.uint8)).view(bool)

    @staticmethod
    def encode(gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode a leading 0 and the prefix sums of ``gaps``, returning the low and high bits."""
        values = np.append(0, np.cumsum(gaps))
        width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        one_positions = (values >> width) + np.arange(len(values))
        high = np.zeros(64 * (one_positions[-1] // 64 + 2), bool)
        high[one_positions] = True
        return _pack_bits(values & (1 << width) - 1, width), np.packbits(high).view(
            "<i8"
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones[indices] - indices) << self._width | _unpack_bits(
            self._low, indices
        )

    def successors(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or the sequence length if none."""
        buckets = np.minimum(targets >> self._width, len(self._bucket_starts) - 2)
        start = self._bucket_starts[buckets]
        stop = self._bucket_starts[buckets + 1]
        target_low_bits = targets & (1 << self._width) - 1
        active = np.flatnonzero(start < stop)
        while len(active):
            lower, upper = start[active], stop[active]
            middle = (lower + upper) >> 1
            is_below = _unpack_bits(self._low, middle) < target_low_bits[active]
            start[active] = lower = np.where(is_below, middle + 1, lower)
            stop[active] = upper = np.where(is_below, upper, middle)
            active = active[lower < upper]
        return start

    @cached_property
    def _ones(self) -> np.ndarray:
        return np.flatnonzero(self._high)

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        zero_positions = np.flatnonzero(~self._high)
        return np.append(0, zero_positions - np.arange(len(zero_positions)))


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the values at ``width`` bits each, prefixed with the width."""
    packed = np.zeros(len(values) * width // 64 + 2, "<i8")
    bit_offsets = np.arange(len(values)) * width
    indices = bit_offsets >> 6
    shifts = bit_offsets & 63
    np.add.at(packed, indices, values << shifts)
    np.add.at(packed[1:], indices, values >> 1 >> 63 - shifts)
    return np.append(width, packed)


def _unpack_bits(packed: np.ndarray, indices: np.ndarray) -> np.ndarray:
    width = int(packed[0])
    bit_offsets = indices * int(packed[0])
    unaligned_view = np.ndarray(packed.nbytes - 15, "<i8", packed, offset=8, strides=1)
    return unaligned_view[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << width) - 1
