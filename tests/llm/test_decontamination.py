"""Test the q-gram filter against full alignment, using synthetic items with intentional edits."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest

from stormstock.llm.decontamination import LeakRules, drop_leaked, find_leaks
from stormstock.llm.queries import benchmark_leaks
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    make_edge_case_benchmark,
    make_edge_case_documents,
    documents,
    apply_random_edits,
    make_document_rows,
    generate_text,
    make_document_row,
    with_conflicting_columns,
)
from tests.support.frames import assert_same_rows, create_df, read_table_rows


def normalize_text(text: str | None) -> str:
    return " ".join((text or "").casefold().split())


def min_substring_edit_distance(passage, text: str) -> int:
    """Return the passage's minimum edit distance to any substring, using the full DP table."""
    chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(next_costs[1:], costs[:-1] + (chars != char))
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return int(costs.min())


def min_window_edit_distance(item: list[str], text: str, window_size: int) -> int:
    """Return the minimum substring edit distance over an item's windows, one DP table each."""
    windows = np.lib.stride_tricks.sliding_window_view(
        np.array(list(map(ord, item))), window_size
    )
    chars = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1, dtype=np.int16)
    costs = np.zeros((len(windows), len(text) + 1), np.int16)
    for column in windows.T:
        next_costs = costs + 1
        next_costs[:, 1:] = np.minimum(
            next_costs[:, 1:], costs[:, :-1] + (chars != column[:, None])
        )
        costs = np.minimum.accumulate(next_costs - offsets, axis=1) + offsets
    return int(costs.min())


def find_expected_leaks(docs, items, rules=LeakRules()):
    for item_id, item in set(items):
        chars = list(normalize_text(item))
        if len(chars) < rules.q:
            continue
        passages = np.array_split(chars, math.ceil(len(chars) / rules.passage_chars))
        for doc_id, text, *_ in docs:
            alignments = [
                (
                    min_substring_edit_distance(passage, normalize_text(text)),
                    len(passage),
                )
                for passage in passages
            ]
            match_distances = [
                distance
                for distance, length in alignments
                if distance <= rules.budgets(length)
            ]
            if match_distances:
                yield doc_id, item_id, len(passages), len(match_distances), sum(
                    match_distances
                )
            elif len(chars) >= rules.window_chars:
                distance = min_window_edit_distance(
                    chars, normalize_text(text), rules.window_chars
                )
                if distance <= rules.budgets(rules.window_chars):
                    yield doc_id, item_id, len(passages), 0, distance


@pytest.mark.parametrize(
    "rules",
    [LeakRules(), LeakRules(passage_chars=40, edit_percent=20, q=3, block_bytes=400)],
)
def test_qgram_filter_matches_full_alignment(spark, rules):
    rng = Random(7)
    items = list(
        enumerate(generate_text(rng, num_words) for num_words in (3, 8, 15, 24, 50))
    )
    texts = [
        generate_text(rng, rng.randrange(8))
        + apply_random_edits(rng, item, len(item) * percent // 100)
        + generate_text(rng, rng.randrange(8))
        for _, item in items
        for percent in range(0, 36, 2)
    ]
    expected = list(find_expected_leaks(make_document_rows(texts), items, rules))
    assert 30 < len({leak[0] for leak in expected}) < len(texts)
    docs = documents(spark, make_document_rows(texts))
    assert_same_rows(
        find_leaks(docs, create_df(spark, BENCHMARK_SCHEMA, items), rules), expected
    )


def test_detects_and_drops_excerpts_from_any_offset(spark):
    rng = Random(10)
    item = normalize_text(generate_text(rng, 70))
    excerpts = [item[offset : offset + 80] for offset in range(len(item) - 79)]
    texts = [
        f"{generate_text(rng, rng.randrange(9))} ({excerpt})" for excerpt in excerpts
    ]
    docs = documents(spark, make_document_rows([*texts, "clean"]))
    benchmark = create_df(spark, BENCHMARK_SCHEMA, [(1, item)])
    leaks = find_leaks(docs, benchmark).select("doc_id", "found_passages", "edits")
    assert_same_rows(leaks, [(doc_id, 0, 0) for doc_id in range(len(texts))])
    assert_same_rows(drop_leaked(docs, benchmark).select("text"), [("clean",)])


def test_edited_excerpts_match_full_alignment_without_spanning_items(spark):
    rng = Random(11)
    items = list(
        enumerate(
            normalize_text(generate_text(rng, num_words)) for num_words in (22, 40)
        )
    )
    texts = [left[-50:] + right[:50] for _, left in items for _, right in items]
    texts += [
        f"({apply_random_edits(rng, item[offset : offset + rng.randint(70, 100)], rng.randrange(12))})"
        for _, item in items
        for offset in range(len(item) - 70)
    ]
    expected = list(find_expected_leaks(make_document_rows(texts), items))
    assert (
        50 < sum(leak[3] == 0 for leak in expected) and len(expected) < len(texts) - 20
    )
    docs = documents(spark, make_document_rows(texts))
    assert_same_rows(
        find_leaks(docs, create_df(spark, BENCHMARK_SCHEMA, items)), expected
    )


def test_handles_edge_case_and_empty_tables(
    spark, awkward_corpus, empty_corpus, tight_limits
):
    expected = list(
        find_expected_leaks(make_edge_case_documents(), make_edge_case_benchmark())
    )
    assert {leak[1] for leak in expected} == {1, 2, None}
    assert_same_rows(benchmark_leaks(spark, awkward_corpus), expected)
    assert benchmark_leaks(spark, empty_corpus).isEmpty()
    docs = documents(spark, make_edge_case_documents())
    assert find_leaks(docs, create_df(spark, BENCHMARK_SCHEMA, [])).isEmpty()


def test_exact_leaks_in_sample_match_substring_search(spark, sample_dir):
    benchmark = read_table_rows(sample_dir, "benchmark")
    items = [(item["item_id"], normalize_text(item["text"])) for item in benchmark]
    texts = [
        (doc["doc_id"], normalize_text(doc["text"]))
        for doc in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    ]
    exact_leaks = benchmark_leaks(spark, sample_dir).filter(
        "found_passages = item_passages AND edits = 0"
    )
    assert expected
    assert_same_rows(exact_leaks.select("doc_id", "item_id"), expected)


def test_detects_items_throughout_long_document_but_not_across_documents(spark):
    rng = Random(8)
    items = [generate_text(rng, 20) for _ in range(5000)]
    texts = [" ".join(items[1:]), items[0][:60], items[0][60:], "a" * 300_000]
    benchmark = create_df(spark, BENCHMARK_SCHEMA, list(enumerate([*items, "a" * 150])))
    leaks = find_leaks(
        documents(spark, make_document_rows(texts)).orderBy("doc_id").coalesce(1),
        benchmark,
    )
    expected = [*[(0, item_id, 0) for item_id in range(1, 5000)], (3, 5000, 0)]
    assert_same_rows(leaks.select("doc_id", "item_id", "edits"), expected)


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    item = generate_text(Random(9), 20)
    rows = [
        make_document_row(1, item),
        make_document_row(1, "clean"),
        make_document_row(None, item),
        make_document_row(None, "clean"),
        make_document_row(2, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    clean_docs = drop_leaked(
        docs, with_conflicting_columns(create_df(spark, BENCHMARK_SCHEMA, [(1, item)]))
    )
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.select("doc_id", "text"), [(1, "clean"), (None, "clean"), (2, None)]
    )
