"""Parallel reader for large CSV files that may contain multiline records.

Spark's built-in reader uses one task for such a file, since a task starting mid-file can't tell
whether it is inside a quoted field. This module reads the file as plain text lines. For each line
containing a quote, it computes the ending quote state for both possible starting states, and a
running aggregate over just those lines resolves the actual state. Only the lines of multiline
records are then shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    when,
)

from stormstock.functions.csv_text import ends_within_quotes
from stormstock.scale.ordered import OrderedGroups, max_before, sum_before
from stormstock.scale.staging import (
    broadcast_if_small,
    checkpoint,
    checkpoint_with_size,
)
from stormstock.sources.csv_files import with_file_position


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV ``record`` as raw text, with its source ``file`` and an ``is_header`` flag.

    ``line`` is the record's starting line number, counted across files in path order.
    """
    scan_df = spark.read.text(path, lineSep="\n")
    scan_df = scan_df.select(col("_metadata.file_path").alias("file"), "value")
    lines = with_file_position(scan_df, "line")
    file_ranges = checkpoint_with_size(
        lines.groupBy("file").agg(
            F.min("line").alias("first"), F.max("line").alias("last")
        )
    )
    multiline_lookup = broadcast_if_small(
        _find_multiline_record_lines(lines, file_ranges.rows)
    )
    tagged_lines = lines.join(multiline_lookup, "line", "left")
    sorted_lines = sort_array(collect_list(struct("line", "value")))
    multiline_records = (
        tagged_lines.filter(col("opening").isNotNull())
        .groupBy("file", "opening")
        .agg(array_join(sorted_lines["value"], "\n"))
    )
    single_line_records = tagged_lines.filter(col("opening").isNull()).select(
        "file", "line", "value"
    )
    return checkpoint(
        single_line_records.union(multiline_records)
        .join(file_ranges.for_join, "file")
        .select(
            "file",
            "line",
            (col("line") == col("first")).alias("is_header"),
            regexp_replace("value", r"\r\z", "").alias("record"),
        )
    )


def _find_multiline_record_lines(lines: DataFrame, file_ranges: DataFrame) -> DataFrame:
    """Map each ``line`` of a multiline record to the record's first line, ``opening``."""
    line, text = col("line"), col("value")
    quote_transitions = lines.filter(text.contains('"')).select(
        "file",
        "line",
        line.alias("until"),
        ends_within_quotes(text).alias("from_outside"),
        ends_within_quotes(concat(lit('"'), text)).alias("from_inside"),
    )
    # An end-of-file marker closes any unterminated quoted field.
    eof_markers = file_ranges.select(
        "file", col("last") + 1, "last", lit(False), lit(False)
    )

    # Each line either resets the quote state to a fixed value, toggles it, or leaves it unchanged.
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    is_toggled = col("swaps") % 2 == 1
    reset_state = struct(line, (from_outside != is_toggled).alias("state"))
    starts_in_quotes = coalesce("settled.state", lit(False)) != is_toggled
    return (
        OrderedGroups.of(quote_transitions.union(eof_markers), ["file"], ["line"])
        .with_aggregates(swaps=sum_before((from_outside & ~from_inside).cast("int")))
        .with_aggregates(
            settled=max_before(when(from_outside == from_inside, reset_state))
        )
        .with_aggregates(opening=max_before(when(~starts_in_quotes, line)))
        .rows.filter(starts_in_quotes & ~from_inside)
        .select(explode(sequence("opening", "until")).alias("line"), "opening")
    )
