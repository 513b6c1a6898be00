from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from stormstock.llm.queries import END_ID, WORD_TOKENIZER, token_file_contents
from stormstock.llm.tables import vocabulary_file
from stormstock.llm.token_files import Vocabulary, read_token_files, write_token_files
from tests.llm.corpora import (
    documents,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.failures import fail_first_task_attempt
from tests.support.frames import assert_same_rows, read_table_rows, collect_tuples


def encode_with_reference_tokenizer(
    texts, tokenizer_name: str = WORD_TOKENIZER
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(vocabulary_file(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, END_ID], "<u4").tobytes() for encoding in encodings
    ]


def by_word() -> Vocabulary:
    return Vocabulary(vocabulary_file(WORD_TOKENIZER), END_ID, by_word=True)


def test_token_files_match_reference_tokenizer(spark, corpus_dir):
    docs = read_table_rows(corpus_dir, "documents")
    docs.sort(
        key=lambda doc: (doc["doc_id"] is not None, doc["doc_id"], doc["text"] or "")
    )
    expected, offset = [], 0
    for doc, ids in zip(
        docs, encode_with_reference_tokenizer([doc["text"] for doc in docs])
    ):
        expected.append((doc["doc_id"], offset, len(ids) // 4, zlib.crc32(ids)))
        offset += len(ids) // 4
    assert_same_rows(token_file_contents(spark, corpus_dir), expected)


def test_byte_bpe_handles_whitespace_long_text_and_task_retries(spark, tmp_path):
    tokenizer_name = "byte_bpe_50k.json"
    texts = ["  two  spaces\n", generate_text(Random(1), 100_000), None]
    docs = with_conflicting_columns(
        fail_first_task_attempt(documents(spark, make_document_rows(texts)))
    )
    write_token_files(
        docs, str(tmp_path), Vocabulary(vocabulary_file(tokenizer_name), END_ID)
    )
    stored_df = read_token_files(spark, str(tmp_path)).select("doc_id", "ids")
    assert_same_rows(
        stored_df, enumerate(encode_with_reference_tokenizer(texts, tokenizer_name))
    )


def test_short_documents_compress_better_with_dictionary_and_allow_random_access(
    spark, tmp_path
):
    rng = Random(2)
    texts = [generate_text(rng, 30) for _ in range(1500)]
    write_token_files(
        documents(spark, make_document_rows(texts)), str(tmp_path), by_word()
    )
    uint16_encodings = [
        np.frombuffer(ids, "<u4").astype("<u2").tobytes()
        for ids in encode_with_reference_tokenizer(texts)
    ]
    size_without_dictionary = sum(
        len(zstandard.compress(ids)) for ids in uint16_encodings
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*.tok"))
        < 0.85 * size_without_dictionary
    )
    single_doc_df = read_token_files(spark, str(tmp_path), col("doc_id") == 777)
    assert collect_tuples(single_doc_df.select("ids")) == [
        tuple(encode_with_reference_tokenizer(texts[777:778]))
    ]


def test_dictionary_training_samples_later_parts_of_long_documents(spark, tmp_path):
    rng = Random(3)
    repeated_text = generate_text(rng, 30)
    texts = [
        " ".join([generate_text(rng, 900), *[repeated_text] * 60]) for _ in range(60)
    ]
    write_token_files(
        documents(spark, make_document_rows(texts)), str(tmp_path), by_word()
    )
    ids = np.frombuffer(
        encode_with_reference_tokenizer([repeated_text])[0], "<u4"
    ).astype("<u2")
    dictionary = (tmp_path / "dictionary.zstd").read_bytes()
    assert any(
        ids[offset : offset + 30].tobytes() in dictionary
        for offset in range(len(ids) - 30)
    )


def test_rejects_existing_output_and_mismatched_dictionary(spark, tmp_path):
    docs = documents(spark, make_document_rows(["ka lo"]))
    write_token_files(docs, str(tmp_path), by_word())
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), by_word())
    # Deliberately corrupt the token file header, then the dictionary.
    (token_file,) = tmp_path.glob("*.tok")
    token_file.write_bytes(bytes(32) + token_file.read_bytes()[32:])
    with pytest.raises(Exception, match="needs another dictionary"):
        read_token_files(spark, str(tmp_path)).collect()
    (tmp_path / "dictionary.zstd").write_bytes(b"something else")
    with pytest.raises(ValueError, match="not the one in its manifest"):
        read_token_files(spark, str(tmp_path))
