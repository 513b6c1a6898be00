"""Column expressions for documents, and helpers that add columns without name collisions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
    zeroifnull,
)

from stormstock.scale.staging import broadcast_if_small

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the document text, with null replaced by an empty string."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def digest(value: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 hash of a string or binary column."""
    return substring(unhex(sha2(value, 256)), 1, 16)


def document_key() -> Column:
    """Return the key for joining results back to documents. Safe for null and duplicate ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into columns so that downstream filters don't recompute it."""
    expanded = inline(array(struct_col))
    new_cols = {name.lower() for name in df.select(expanded).columns}
    other_cols = [name for name in df.columns if name.lower() not in new_cols]
    return df.select(*[f"`{name.replace('`', '``')}`" for name in other_cols], expanded)


def with_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    derive: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join a key-value lookup table with unique keys and add columns derived from the value.

    ``derive`` receives null for a missing key. The lookup table is broadcast if its measured size
    is small; otherwise the columns in use are shuffled and adaptive execution handles key skew.
    """
    key_name = unique_column_name(df, "_key")
    value_name = unique_column_name(df, "_value")
    renamed_lookup = broadcast_if_small(lookup.toDF(key_name, value_name))
    joined = df.withColumn(key_name, key).join(renamed_lookup, key_name, "left")
    return joined.withColumns(derive(col(value_name))).drop(key_name, value_name)


def with_part_start(df: DataFrame, weight: Column) -> DataFrame:
    """Add ``part_start``: the total weight of the rows with a lower ``part``.

    ``part`` is the partition id of the task that wrote the row, so there is one total per task.
    """
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy("part").agg(F.sum(weight).alias("total"))
    offsets = totals.select("part", zeroifnull(F.sum("total").over(preceding)))
    return with_lookup(df, col("part"), offsets, lambda offset: {"part_start": offset})
