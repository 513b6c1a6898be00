from __future__ import annotations

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from stormstock.llm.language_model import score, train_and_score
from stormstock.llm.ngram_trie import (
    ONE_CODE,
    ZERO_CODE,
    EliasFano,
    look_up,
    write_trie,
)
from stormstock.llm.parcels import FAN_OUT, pack, unpack
from stormstock.llm.queries import language_model_scores
from stormstock.llm.token_blocks import distinct_ngrams
from stormstock.session import SLICE_ROWS
from tests.llm.corpora import (
    documents,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frames
from tests.support.failures import fail_first_task_attempt
from tests.support.frames import assert_same_rows, collect_dicts, read_table_rows


class ReferenceModel:
    """Dictionary-based reference implementation of the n-gram language model."""

    def __init__(self, texts, order: int = 3, strength: float = 300.0):
        self.order, self.strength = order, strength
        self.counts, self.contexts = Counter(), Counter()
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            self.counts.update(ngram[start:] for start in range(order))
            self.contexts.update(ngram[start:-1] for start in range(order))
        self.tokens = self.contexts[()]
        self.whole = self.tokens + 0.1 * (
            sum(len(ngram) == 1 for ngram in self.counts) + 1
        )

    def grams(self, text: str | None):
        tokens = (
            ["start"] * (self.order - 1)
            + (text or "").encode().lower().split()
            + ["end"]
        )
        return zip(*[tokens[shift:] for shift in range(self.order)])

    def score(self, text: str | None) -> tuple:
        def quantize(value: float) -> float:
            return value and 10 ** (round(64 * math.log10(value)) / 64)

        unigram_counts = []
        unigram_log_prob = 0.0
        ngram_log_prob = 0.0
        for ngram in self.grams(text):
            unigram_counts.append(self.counts[ngram[-1:]])
            unigram_log_prob += math.log10(
                prob := (unigram_counts[-1] + 0.1) / self.whole
            )
            for start in reversed(range(self.order - 1)):
                denominator = self.contexts[ngram[start:-1]] + self.strength
                ngram_count = self.counts[ngram[start:]]
                prob = (
                    quantize(ngram_count / denominator)
                    + quantize(self.strength / denominator) * prob
                )
            ngram_log_prob += math.log10(prob)
        return (
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            self.tokens,
            unigram_log_prob,
            ngram_log_prob,
        )


def test_scores_match_reference_model(spark, corpus_dir, sample_dir):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(corpus_dir, "documents")
    ]
    held_out = {
        doc_id: doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, _ in docs
    }
    model = ReferenceModel(text for doc_id, text in docs if not held_out[doc_id])
    result = language_model_scores(spark, corpus_dir).toArrow()
    assert_same_rows(
        result,
        [(doc_id, held_out[doc_id], *model.score(text)) for doc_id, text in docs],
    )
    if corpus_dir == sample_dir:
        beats_baseline = [
            row["score"] > row["base_score"]
            for row in collect_dicts(result)
            if row["held_out"]
        ]
        assert sum(beats_baseline) > 0.8 * len(beats_baseline)


def test_hot_token_does_not_skew_shards_and_saved_model_scores_new_texts(
    spark, tmp_path
):
    rng = Random(1)
    texts = [generate_text(rng, 60).replace(" ", " the ") for _ in range(100)]
    model = ReferenceModel(texts, order=4, strength=2.0)
    new_texts = [texts[0], "the unseen the ka", None]
    docs = with_conflicting_columns(
        fail_first_task_attempt(documents(spark, make_document_rows(texts)))
    )
    with frames.settings(spark, {SLICE_ROWS.key: "200", FAN_OUT.key: "3"}):
        scores = train_and_score(docs, lit(True), str(tmp_path), order=4, strength=2.0)
        assert_same_rows(
            scores, [(doc_id, *model.score(text)) for doc_id, text in enumerate(texts)]
        )
    shard_sizes = [
        file.stat().st_size for file in (tmp_path / "order-2").glob("shard-*")
    ]
    assert len(shard_sizes) == 15 and max(shard_sizes) < 2 * np.mean(shard_sizes)
    rescored = score(documents(spark, make_document_rows(new_texts)), str(tmp_path))
    assert_same_rows(
        rescored,
        [(doc_id, *model.score(text)) for doc_id, text in enumerate(new_texts)],
    )


def test_hot_context_backoff_applies_to_unseen_words_on_every_shard(spark, tmp_path):
    # Synthetic text, plus near-duplicates that each have one word intentionally replaced.
    words = generate_text(Random(4), 12).split()
    duplicates = [" ".join(words)] * 400
    near_duplicates = [
        " ".join([*words[:pos], replacement, *words[pos + 1 :]])
        for pos in range(12)
        for replacement in words
    ]
    model = ReferenceModel(duplicates)
    docs = documents(spark, make_document_rows(duplicates + near_duplicates))
    with frames.settings(spark, {SLICE_ROWS.key: "100"}):
        scores = train_and_score(docs, col("doc_id") < len(duplicates), str(tmp_path))
        assert_same_rows(
            scores,
            [
                (doc_id, *model.score(text))
                for doc_id, text in enumerate(duplicates + near_duplicates)
            ],
        )
    rescored = score(
        documents(spark, make_document_rows(near_duplicates)), str(tmp_path)
    )
    assert_same_rows(
        rescored,
        [(doc_id, *model.score(text)) for doc_id, text in enumerate(near_duplicates)],
    )


def test_scores_long_text_with_and_without_training_data(spark, tmp_path):
    long_text = generate_text(Random(2), 200_000)
    docs = documents(spark, make_document_rows([long_text]))
    for name, is_training, training_texts in [
        ("all", True, [long_text]),
        ("none", None, []),
    ]:
        scores = train_and_score(docs, lit(is_training), str(tmp_path / name), order=2)
        assert_same_rows(
            scores, [(0, *ReferenceModel(training_texts, order=2).score(long_text))]
        )


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**45)), st.lists(st.integers(0, 2**47))
)
def test_elias_fano_returns_values_and_successors(gaps, extra_targets):
    values = np.cumsum([0, *gaps])
    sequence = EliasFano(*EliasFano.encode(np.array(gaps, np.int64)))
    targets = np.concatenate([values, values + 1, np.array(extra_targets, np.int64)])
    assert np.array_equal(sequence[np.arange(len(values))], values)
    assert np.array_equal(
        sequence.successors(targets), np.searchsorted(values, targets)
    )


def test_trie_is_compact_and_matches_only_stored_ngrams(tmp_path):
    rng = np.random.default_rng(3)
    uri = f"file:{tmp_path}/trie.bin"
    query_ngrams, _ = distinct_ngrams(rng.zipf(1.3, (3, 50_000)) % 2**20)
    is_stored = rng.random(query_ngrams.shape[1]) < 0.5
    stored_ngrams = query_ngrams[:, is_stored]
    backoff_by_context = {
        context: i % 999 + 1
        for i, context in enumerate(sorted(set(zip(*stored_ngrams[:2]))))
    }
    write_trie(
        uri,
        stored_ngrams,
        stored_ngrams[2] % 1000,
        np.array(list(backoff_by_context.values())),
    )
    prob_codes, backoff_codes = look_up(uri, query_ngrams)
    assert np.array_equal(
        prob_codes, np.where(is_stored, query_ngrams[2] % 1000, ZERO_CODE)
    )
    assert backoff_codes.tolist() == [
        backoff_by_context.get(context, ONE_CODE) for context in zip(*query_ngrams[:2])
    ]
    assert (tmp_path / "trie.bin").stat().st_size < 8 * stored_ngrams.shape[1]


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300), st.just(7))
    )
)
def test_packing_is_lossless(records):
    fields = np.array(records, np.int64).reshape(-1, 3).T
    assert np.array_equal(unpack(pack(*fields)), fields)
