"""Search functions for sorted arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when


def count_at_most(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements less than or equal to ``value`` in an ascending array of known length.

    Uses binary search, so the per-row cost is logarithmic in the array length.
    """
    steps = lit([1 << bit for bit in reversed(range(max(length, 1).bit_length()))])

    def advance(acc: Column, step: Column) -> Column:
        return when(get(sorted_array, acc + step - 1) <= value, acc + step).otherwise(
            acc
        )

    return aggregate(steps, lit(0), advance)
