"""Tests for quality filtering and line deduplication, which both use per-host line frequencies."""

from __future__ import annotations

from random import Random
from unittest import mock

import duckdb
import pytest

from stormstock.llm import queries, sql
from stormstock.llm.line_dedup import remove_boilerplate
from stormstock.llm.quality import QualityRules, judge_quality
from tests.llm.corpora import (
    documents,
    make_document_rows,
    generate_text,
    make_document_row,
    with_conflicting_columns,
)
from tests.support.frames import assert_same_rows, collect_dicts, collect_tuples


def collect_sorted_by_id(df, *columns) -> list[tuple]:
    return collect_tuples(df.orderBy("doc_id").select(*columns))


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.quality_verdicts, sql.QUALITY_VERDICTS),
        (queries.texts_without_boilerplate, sql.TEXTS_WITHOUT_BOILERPLATE),
    ],
    ids=["quality", "boilerplate"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, statement):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'")
        expected = conn.sql(statement).fetchall()
    assert_same_rows(query(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.texts_without_boilerplate,
        queries.shard_assignments,
    ],
)
def test_query_does_not_serialize_python_functions(spark, awkward_corpus, query):
    with mock.patch("pyspark.cloudpickle.dumps", side_effect=AssertionError):
        assert query(spark, awkward_corpus).count()


def test_quality_metrics_match_hand_computed_values(spark):
    texts = [
        "a b c d e f a b c d e g",
        "x x x x x x",
        "x x x x x",
        "é#\n \né#\n \né# ",
        None,
    ]
    metrics = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assert collect_sorted_by_id(
        judge_quality(documents(spark, make_document_rows(texts))), *metrics
    ) == [
        (12, 12, 0, 0, 10),
        (6, 6, 0, 0, 6),
        (5, 5, 0, 0, 0),
        (3, 6, 3, 1, 0),
        (0, 0, 0, 0, 0),
    ]


def test_removes_frequent_lines_and_rejects_documents_left_too_short(spark):
    rules = QualityRules(
        min_words=2, short_line_chars=20, short_line_documents=2, long_line_documents=3
    )
    quote = "a long line that three pages quote"
    texts = [
        f"Menu 1\nown words\n{quote}",
        f"MENU  22\ntwice seen\n{quote}",
        f" menu 3\nanother\ntwice seen\n{quote}",
        "menu 4\nalone",
    ]
    docs = documents(
        spark,
        [
            *make_document_rows(texts),
            make_document_row(9, "menu 5\nalone", "other site"),
        ],
    )
    assert collect_sorted_by_id(
        judge_quality(docs, rules=rules), "clean_text", "kept"
    ) == [
        (f"own words\n{quote}", True),
        (f"twice seen\n{quote}", True),
        (f"another\ntwice seen\n{quote}", True),
        ("alone", False),
        ("menu 5\nalone", True),
    ]


def test_default_line_thresholds_apply_to_small_hosts(spark):
    rng, rows, expected = Random(4), [], []
    short_line = "sign in to read on"
    long_line = generate_text(rng, 40)
    cases = [
        (short_line, 5, 0),
        (short_line, 6, 1),
        (long_line, 20, 0),
        (long_line, 21, 1),
    ]
    for line, n_pages, n_removed in cases:
        texts = [f"{line}\n{generate_text(rng, 8)}" for _ in range(n_pages)]
        rows += make_document_rows(texts, f"site of {n_pages}", len(rows))
        expected += [(False, n_removed, not n_removed)] * n_pages
    quality_df = judge_quality(documents(spark, rows))
    assert (
        collect_sorted_by_id(quality_df, "base_failed", "n_removed_lines", "kept")
        == expected
    )


def test_boilerplate_ratio_is_per_host_and_keeps_lines_at_threshold(spark):
    unique_lines = [f"own {letter}" for letter in "abcdefgh"]
    small_host_rows = make_document_rows(
        [
            f"{unique_lines[0]}\nfooter\nhalf",
            f"half\n{unique_lines[1]}\nfooter",
            "footer",
            unique_lines[2],
        ]
    )
    large_host_rows = make_document_rows(
        [*(f"{text}\nfooter" for text in unique_lines[:3]), *unique_lines[3:]],
        "large",
        10,
    )
    cleaned_df = remove_boilerplate(
        documents(spark, small_host_rows + large_host_rows), ratio=0.5, min_pages=2
    )
    expected = [
        f"{unique_lines[0]}\nhalf",
        f"half\n{unique_lines[1]}",
        "",
        unique_lines[2],
        *[row[1] for row in large_host_rows],
    ]
    assert [
        text for (text,) in collect_sorted_by_id(cleaned_df, "clean_text")
    ] == expected


def test_duplicate_documents_are_not_treated_as_boilerplate(spark):
    docs = documents(spark, make_document_rows([generate_text(Random(1), 12)] * 80))
    assert set(collect_sorted_by_id(remove_boilerplate(docs), "n_removed_lines")) == {
        (0,)
    }
    assert set(collect_sorted_by_id(judge_quality(docs), "kept")) == {(True,)}


def test_long_text_is_measured_and_cleaned_without_truncation(spark):
    rng = Random(3)
    lines = [generate_text(rng, 8) for _ in range(15_000)]
    long_text = "\nfooter\n".join(lines * 2)
    docs = documents(
        spark,
        make_document_rows([long_text, *[f"{line}\nfooter" for line in lines[:60]]]),
    )
    (result,) = collect_dicts(judge_quality(docs).filter("doc_id = 0"))
    assert result["clean_text"] == "\n".join(lines * 2)
    assert result["n_words"] == 269_999 and result["n_dup_lines"] == 15_000 + 29_998
    assert result["n_repeat_words"] >= 269_998 and not result["kept"]


@pytest.mark.parametrize("operator", [judge_quality, remove_boilerplate])
def test_extra_columns_pass_through_without_affecting_results(
    spark, awkward_corpus, operator
):
    docs = spark.read.parquet(f"{awkward_corpus}/documents.parquet")
    baseline_df = operator(docs)
    extra_columns_df = operator(with_conflicting_columns(docs))
    assert_same_rows(
        extra_columns_df.select(baseline_df.columns), collect_tuples(baseline_df)
    )
    assert set(collect_tuples(extra_columns_df.select("_key", "line", "`a.b`"))) == {
        ("theirs",) * 3
    }
