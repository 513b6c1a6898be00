"""Count the pages per host that contain each line, and remove selected lines from documents.

Text is split on line feeds. Lines are normalised before comparison: lowercased and trimmed, with
each number replaced by 0 and whitespace collapsed. Blank lines are never counted or removed.

A page is a distinct text within a host. Exact duplicates count once; otherwise their lines would
look like boilerplate and be removed from the original too. Null hosts are treated as one host.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from stormstock.llm.columns import digest, let, text_or_empty, with_lookup
from stormstock.scale.staging import (
    StagedTable,
    broadcast_if_small,
    with_pushdown_barrier,
)


def normalise_line(line: Column) -> Column:
    """Collapse whitespace, replace numbers with 0, trim and lowercase a line for comparison."""
    collapsed = regexp_replace(line, r"\s\s+|[\x09-\x0D]", " ")
    return lower(trim(regexp_replace(collapsed, "[0-9]+", "0")))


@dataclass(frozen=True)
class HostLines:
    """Line hashes for a set of documents. Counting shuffles only the hashes, never the text."""

    host: str
    lines: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, host_col: str) -> HostLines:
        """Hash the lines in a single pass over the documents."""
        normalised = col("form")
        space_count = octet_length(normalised) - octet_length(
            replace(normalised, lit(" "))
        )
        # Without the pushdown barrier, generated code would rehash the full text for every line.
        pages = with_pushdown_barrier(docs.select(*_page_key(host_col), "text"), "page")
        lines = (
            pages.select("host", "page", posexplode(split(text_or_empty(), "\n")))
            .select("host", "page", "pos", normalise_line(col("col")).alias("form"))
            .select(
                "host",
                "page",
                col("pos").alias("position"),
                when(normalised != "", xxhash64(normalised)).alias("line"),
                length(normalised).alias("line_chars"),
                (space_count + 1).alias("words"),
            )
        )
        return cls(host_col, StagedTable.of(lines, "lines").rows)

    def pages_per_line(self) -> DataFrame:
        """Return ``line_chars`` and the distinct ``pages`` count per ``host`` and ``line``."""
        return (
            self.lines.filter(col("line").isNotNull())
            .groupBy("host", "line", "line_chars")
            .agg(count_distinct("page").alias("pages"))
        )

    def pages_per_host(self) -> DataFrame:
        """Count distinct pages per ``host`` as ``host_pages``, including any empty page."""
        first_lines = self.lines.filter(col("position") == 0)
        return first_lines.groupBy("host").agg(
            count_distinct("page").alias("host_pages")
        )

    def removed_from(self, docs: DataFrame, lines_to_remove: DataFrame) -> DataFrame:
        """Remove the given (``host``, ``line``) pairs from the documents.

        Adds ``clean_text``, ``n_removed_lines`` and ``n_removed_words``. The counts come from the
        hashed lines, so a query that selects no text columns never shuffles text.
        """
        positions = (
            self.lines.join(
                broadcast_if_small(lines_to_remove.select("host", "line")),
                ["host", "line"],
            )
            .groupBy("host", "page")
            .agg(collect_set(struct("position", "words")).alias("positions"))
            .select(struct("host", "page"), "positions")
        )
        return with_lookup(
            docs, struct(*_page_key(self.host)), positions, _clean_text_columns
        )


def _page_key(host_col: str) -> tuple[Column, Column]:
    return xxhash64(host_col).alias("host"), digest(text_or_empty()).alias("page")


def _clean_text_columns(removed: Column) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        kept_positions = array_except(
            sequence(lit(0), size(lines) - 1), removed["position"]
        )
        return array_join(
            transform(kept_positions, lambda position: lines[position]), "\n"
        )

    clean_text = let(split("text", "\n"), join_remaining_lines)
    removed_word_count = aggregate(removed["words"], lit(0), lambda acc, x: acc + x)
    return {
        "clean_text": when(removed.isNull(), col("text")).otherwise(clean_text),
        "n_removed_lines": zeroifnull(array_size(removed)).cast("long"),
        "n_removed_words": zeroifnull(removed_word_count).cast("long"),
    }
