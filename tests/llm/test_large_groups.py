"""Data skew tests: a large group of documents must not be processed by a single task."""

from __future__ import annotations

from random import Random

from stormstock.llm import suffix_dedup
from tests.llm.corpora import documents, generate_text, make_document_row
from tests.support.frames import assert_same_rows


def test_duplicate_row_contexts_are_compared_once(spark, monkeypatch):
    num_duplicates = 300
    original_compare = suffix_dedup._compared

    def compare_with_size_check(bucket, match_bytes):
        if len(bucket) >= num_duplicates:
            raise AssertionError(f"One task was given {len(bucket)} contexts.")
        return original_compare(bucket, match_bytes)

    monkeypatch.setattr(suffix_dedup, "_compared", compare_with_size_check)
    passage = generate_text(Random(1), 150)
    rows = [
        *[make_document_row(1, f"[{passage}]")] * num_duplicates,
        make_document_row(2, f"({passage})"),
    ]
    deduplicated = suffix_dedup.remove_repeats(documents(spark, rows), batches=1)
    assert_same_rows(
        deduplicated.select("doc_id", "kept_bytes"),
        [*[(1, b"")] * num_duplicates, (2, b"()")],
    )
