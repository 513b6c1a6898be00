from __future__ import annotations

from functools import cache
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from stormstock.llm.bpe import SPLIT_PATTERN, BytePairCodec, TreeCoder, read_ranks
from stormstock.llm.queries import BYTE_RANKS, byte_pair_round_trips
from stormstock.llm.tables import vocabulary_file
from tests.llm.corpora import documents, make_document_rows
from tests.support.frames import assert_same_rows, read_table_rows

RANK_FILES = [BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"]


@cache
def library(name: str = BYTE_RANKS) -> tiktoken.Encoding:
    ranks = read_ranks(vocabulary_file(name))
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def coder(leaf_bytes: int, name: str = BYTE_RANKS) -> TreeCoder:
    return TreeCoder(read_ranks(vocabulary_file(name)), SPLIT_PATTERN, leaf_bytes)


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus_dir):
    expected = []
    for doc in read_table_rows(corpus_dir, "documents"):
        ids = library().encode_ordinary(text := doc["text"] or "")
        hashes = [
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        ]
        expected.append((doc["doc_id"], len(ids), *hashes))
    assert_same_rows(byte_pair_round_trips(spark, corpus_dir), expected)


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.tuples(
            st.text("ab e'lst0-=\n\t\x1c\x85é字😀\0", max_size=6), st.integers(1, 40)
        )
    ),
    st.sampled_from([1, 3, 16]),
    st.sampled_from(RANK_FILES),
)
def test_token_ids_are_independent_of_leaf_size(runs, leaf_bytes, name):
    text = "".join(fragment * repeats for fragment, repeats in runs)
    tree_coder = coder(leaf_bytes, name)
    ids = tree_coder.encode(text).tolist()
    assert ids == library(name).encode_ordinary(text)
    assert tree_coder.decode(ids) == text.encode()


@pytest.mark.parametrize("name", RANK_FILES)
def test_encoding_matches_tiktoken_for_each_vocabulary_token(name):
    texts = [
        token.decode(errors="ignore") for token in read_ranks(vocabulary_file(name))
    ]
    for text in texts:
        assert coder(3, name).encode(text).tolist() == library(name).encode_ordinary(
            text
        )
    texts += [text * 3 + "\0" for text in texts]
    batch_encoded = [ids.tolist() for ids in coder(1024, name).encode_all(texts)]
    assert batch_encoded == [library(name).encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("unit", ["a", "=", " ", "ab", "字", "123"])
def test_encoding_matches_tiktoken_for_long_repeated_text(unit):
    text = unit * 20_001
    assert coder(256).encode(text).tolist() == library().encode_ordinary(text)


def test_encodes_and_decodes_columns_separately(spark):
    codec = BytePairCodec(spark, vocabulary_file(BYTE_RANKS))
    docs = documents(spark, make_document_rows(["It's été", None]))
    encoded_df = docs.select(
        when(col("text").isNotNull(), codec.encode(col("text"))).alias("ids")
    )
    assert_same_rows(
        encoded_df.withColumn("bytes", codec.decode(col("ids"))),
        [(library().encode_ordinary("It's été"), "It's été".encode()), (None, b"")],
    )
