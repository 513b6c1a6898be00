"""Quality filters for documents that are too short, repetitive or mostly host boilerplate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stormstock.llm.columns import WORD, let, text_or_empty, with_fields
from stormstock.llm.lines import HostLines

_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. A value exactly at its threshold passes."""

    # Minimum word count, checked both before and after boilerplate removal.
    min_words: int = 10
    max_repeat_percent: int = 20
    # Maximum documents per host that may share a line. Short lines tend to be menus and notices;
    # long lines are more often quoted prose or shared by near duplicates, so their limit is higher.
    short_line_chars: int = 100
    short_line_documents: int = 5
    long_line_documents: int = 20
    # Minimum percentage of a document's words that must remain after boilerplate removal.
    min_left_percent: int = 30


def judge_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, ``clean_text`` and a ``kept`` flag to each document.

    The metrics, computed on the original text, are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by five-word windows that occur more than once). Too few words or too much repetition
    sets ``base_failed``; null and empty texts always fail.

    Lines shared by too many documents of the same host are then removed (see
    ``stormstock.llm.lines``), producing ``n_removed_lines`` and ``n_words_left``. A document is
    kept if it passes the base checks and enough of its words remain.
    """
    lines = HostLines.of(docs, host)
    is_short_line = col("line_chars") <= rules.short_line_chars
    max_pages = when(is_short_line, rules.short_line_documents).otherwise(
        rules.long_line_documents
    )
    boilerplate = lines.pages_per_line().filter(col("pages") > max_pages)
    docs_with_metrics = with_fields(
        docs, let(regexp_extract_all(text_or_empty(), lit(WORD), 0), _quality_metrics)
    )

    word_count = col("n_words")
    words_left = col("n_words") - col("n_removed_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * word_count
    base_failed = (word_count < rules.min_words) | is_repetitive
    too_few_left = (words_left < rules.min_words) | (
        100 * words_left < rules.min_left_percent * word_count
    )
    return lines.removed_from(docs_with_metrics, boilerplate).withColumns(
        {
            "n_words_left": words_left,
            "base_failed": base_failed,
            "kept": ~base_failed & ~too_few_left,
        }
    )


def _quality_metrics(words: Column) -> Column:
    non_blank_lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WORD)
    )
    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text_or_empty(), lit(_SYMBOL)),
        "n_dup_lines": let(non_blank_lines, _count_duplicates),
        "n_repeat_words": _count_repeated_words(words),
    }
    return struct(*[value.cast("long").alias(name) for name, value in metrics.items()])


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows, using a sort to stay efficient on long texts."""
    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    offsets = range(_WINDOW_WORDS)
    # Avoid ``slice``: inside a lambda, it copies the whole array for every window.
    hashes = transform(
        starts, lambda start: xxhash64(*[words[start + offset] for offset in offsets])
    )

    def compute_coverage(windows: Column) -> Column:
        sorted_windows = sort_array(
            arrays_zip(windows.alias("hash"), starts.alias("start"))
        )
        return when(
            _count_duplicates(windows) > 0,
            let(let(sorted_windows, _repeated_window_starts), _count_covered_words),
        )

    return coalesce(
        when(size(words) > _WINDOW_WORDS, let(hashes, compute_coverage)), lit(0)
    )


def _repeated_window_starts(windows: Column) -> Column:
    def equals_neighbour(window: Column, i: Column) -> Column:
        return window["hash"].isin(
            get(windows, i - 1)["hash"], get(windows, i + 1)["hash"]
        )

    return sort_array(F.filter(windows, equals_neighbour)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, i: Column) -> Column:
        return least(start - get(starts, i - 1), lit(_WINDOW_WORDS))

    return aggregate(
        transform(starts, count_newly_covered), lit(0), lambda acc, x: acc + x
    )
