"""Remove boilerplate lines that appear on a large fraction of a host's pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stormstock.llm.lines import HostLines
from stormstock.scale.staging import broadcast_if_small


def remove_boilerplate(
    docs: DataFrame, host: str = "source", ratio: float = 0.005, min_pages: int = 5
) -> DataFrame:
    """Add ``clean_text`` with boilerplate removed, ``n_removed_lines`` and ``n_removed_words``.

    A line is boilerplate if the fraction of the host's pages containing it is strictly greater than
    ``ratio``. It must also appear on at least ``min_pages`` pages, since on a small host every line
    exceeds the ratio. See ``stormstock.llm.lines`` for the definitions of line and page. No rows
    are dropped: text that is entirely boilerplate becomes empty, and nulls are preserved.
    """
    lines = HostLines.of(docs, host)
    boilerplate = (
        lines.pages_per_line()
        .filter(col("pages") >= min_pages)
        .join(broadcast_if_small(lines.pages_per_host()), "host")
        .filter(col("pages") / col("host_pages") > ratio)
    )
    return lines.removed_from(docs, boilerplate)
