"""CSV I/O with headers that round-trips surrounding whitespace, quotes, backslashes and newlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from stormstock.scale.ordered import OrderedGroups, sum_before
from stormstock.scale.staging import broadcast_if_small, checkpoint

# By default, Spark escapes quotes with a backslash and trims whitespace on write.
_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that preserves row order across part files sorted by name."""
    return df.write.format("csv").options(
        **_CSV_OPTIONS, **_PRESERVE_WHITESPACE_OPTIONS, lineSep="\n"
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files whose header matches the schema, using one task per file.

    Empty string fields are read as empty strings, never null. A malformed record fails the job.
    """
    df = spark.read.options(
        **_CSV_OPTIONS,
        # Defaults to U+0000, which the reader would then strip from quoted fields.
        charToEscapeQuoteEscaping='"',
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    ).csv(path, schema)
    return df.fillna("")


def with_file_position(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number to a file scan, continuing across files in path order.

    A task reads each file split sequentially and assigns its rows consecutive IDs. Only the
    per-split row counts are summed across tasks, so the rows are never sorted or shuffled.
    """
    split_keys = ["_file", "_offset"]
    staged = checkpoint(
        scan_df.select(
            "*",
            col("_metadata.file_path").alias("_file"),
            col("_metadata.file_block_start").alias("_offset"),
            monotonically_increasing_id().alias("_row"),
        )
    )
    split_sizes = staged.groupBy(*split_keys).agg(
        count("*").alias("size"), F.min("_row").alias("first_row")
    )
    row_offsets = (
        OrderedGroups.of(split_sizes.withColumn("scan", lit(0)), ["scan"], split_keys)
        .with_aggregates(rows_before=sum_before("size"))
        .rows.select(
            *split_keys, (col("rows_before") - col("first_row") + 1).alias("_shift")
        )
    )
    return staged.join(broadcast_if_small(row_offsets), split_keys).select(
        (col("_row") + col("_shift")).alias(output_col),
        *[col(f"`{c}`") for c in scan_df.columns],
    )
