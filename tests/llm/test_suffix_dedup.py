from __future__ import annotations

from collections import Counter
from hashlib import sha256
from itertools import groupby
from random import Random

import pytest

from stormstock.llm.queries import long_repeat_removals
from stormstock.llm.suffix_dedup import cut_repeats, remove_repeats
from stormstock.llm.suffix_index import SuffixIndex
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.failures import stopped_at_commit
from tests.support.frames import assert_same_rows, get_physical_plan, read_table_rows


def reference_suffix_dedup(
    texts: list[str | None], window_size: int
) -> list[tuple[int, int, bytes]]:
    """Remove repeated substrings by counting every sliding window of bytes.

    Return (original byte length, removed span count, remaining bytes) for each text.
    """
    encoded = [(text or "").encode() for text in texts]
    hashes_by_text = [
        [
            hash(t[offset : offset + window_size])
            for offset in range(len(t) - window_size + 1)
        ]
        for t in encoded
    ]
    counts = Counter(window_hash for hashes in hashes_by_text for window_hash in hashes)
    results = []
    for text, hashes in zip(encoded, hashes_by_text):
        removal_mask = bytearray(len(text))
        for offset in (
            offset
            for offset, window_hash in enumerate(hashes)
            if counts[window_hash] > 1
        ):
            removal_mask[offset : offset + window_size] = b"\1" * window_size
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                len(text),
                sum(is_removed for is_removed, _ in groupby(removal_mask)),
                kept_bytes,
            )
        )
    return results


def assert_matches_reference(result_df, rows, window_size: int) -> None:
    expected = reference_suffix_dedup([row[1] for row in rows], window_size)
    assert_same_rows(
        result_df.selectExpr("doc_id", "size(removed_spans)", "kept_bytes"),
        [
            (row[0], n_spans, kept_bytes)
            for row, (_, n_spans, kept_bytes) in zip(rows, expected)
        ],
    )


def test_removals_match_brute_force_reference(spark, corpus_dir):
    docs = read_table_rows(corpus_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            size,
            size - len(kept_bytes),
            n_spans,
            sha256(kept_bytes).hexdigest(),
        )
        for doc, (size, n_spans, kept_bytes) in zip(
            docs, reference_suffix_dedup([doc["text"] for doc in docs], 400)
        )
    ]
    assert_same_rows(long_repeat_removals(spark, corpus_dir), expected)


def test_handles_length_threshold_overlaps_and_long_texts(spark):
    rng = Random(1)
    at_threshold, below_threshold, other_at_threshold = (
        "".join(rng.choices("abcdefgh", k=n)) for n in (400, 399, 400)
    )
    long_text = generate_text(rng, 60_000)
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        f"{at_threshold}{other_at_threshold}",
        other_at_threshold,
    ]
    texts += [
        "z" * 400,
        "y" * 401,
        f"é{'xw' * 100_000}è",
        long_text,
        long_text[110_000:130_000],
    ]
    docs = with_conflicting_columns(documents(spark, make_document_rows(texts)))
    assert_matches_reference(
        remove_repeats(docs, batches=1), make_document_rows(texts), 400
    )


def test_index_merges_equal_sized_levels_and_recovers_after_restart(spark, tmp_path):
    rng, index_dir = Random(2), str(tmp_path)
    originals = ["".join(rng.choices("ab\0", k=300)) for _ in range(12)]
    rows = make_document_rows(
        apply_random_edits(rng, rng.choice(originals), 8) for _ in range(39)
    )
    rows.append(rows[0])
    batches = [documents(spark, rows[start : start + 8]) for start in range(0, 40, 8)]
    level_sizes = []
    for batch in batches:
        if batch is batches[1]:
            with stopped_at_commit(1):
                SuffixIndex(spark, index_dir, 48).add(batch)
        index = SuffixIndex(spark, index_dir, 48)
        index.add(batch)
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert_matches_reference(cut_repeats(documents(spark, rows), index), rows, 48)

    plan = get_physical_plan(
        index._aligned(*[name for _, name in index._state["levels"]], "inner")
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert not spark.catalog.listTables(pattern="level_*")
    with pytest.raises(ValueError, match="48 bytes"):
        SuffixIndex(spark, index_dir, 400)
