"""Queries that run each operator on a full table in a data directory, with hashes replacing text."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    xxhash64,
    zeroifnull,
)

from stormstock.llm.bpe import BytePairCodec
from stormstock.llm.columns import text_bytes, text_or_empty
from stormstock.llm.decontamination import find_leaks
from stormstock.llm.html_text import extract_main_text
from stormstock.llm.language_model import train_and_score
from stormstock.llm.line_dedup import remove_boilerplate
from stormstock.llm.quality import judge_quality
from stormstock.llm.sharding import assign_shards, number_slots
from stormstock.llm.simhash import near_duplicate_groups
from stormstock.llm.suffix_dedup import remove_repeats
from stormstock.llm.tables import read_table, vocabulary_file
from stormstock.llm.token_files import Vocabulary, read_token_files, write_token_files
from stormstock.scale.staging import checkpoint_with_aggregate
from stormstock.session import new_output_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SHARDS = 16
FOLDS = 10


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics and its quality filter result."""
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_words_left",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 size-balanced shards and to a slot within that shard.

    Identical texts are co-located. The sharding strategy (``law``) is "bytes": shards are balanced
    by size, so adding a shard would move the boundaries and ``grown_shard`` is always null.
    """
    size = (length(text_bytes()) + 1).cast("long")
    doc_sizes, total_bytes = checkpoint_with_aggregate(
        read_table(spark, data_dir, "documents")
        .withColumns({"size": size, "text_crc32": crc32(text_bytes())})
        .withColumn("text", xxhash64(text_or_empty())),
        F.sum("size"),
    )
    target_bytes = math.ceil((total_bytes or 1) / SHARDS)
    sharded_docs = assign_shards(
        doc_sizes, col("size"), ["lang", "source", "n_chars"], target_bytes, "text"
    )
    return number_slots(
        sharded_docs.select("doc_id", "size", "text_crc32", "shard")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with its source's boilerplate lines removed."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "source", col("clean_text").alias("text"), "n_removed_lines"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, dropping menus, notices and markup."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing a benchmark passage, with one row per document and item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def token_file_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    token_dir = output_dir or new_output_path(spark, "tokens")
    vocabulary = Vocabulary(vocabulary_file(WORD_TOKENIZER), END_ID, by_word=True)
    write_token_files(read_table(spark, data_dir, "documents"), token_dir, vocabulary)
    docs = read_token_files(spark, token_dir)
    return docs.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the lowest id in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def byte_pair_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded bytes."""
    round_trip = BytePairCodec(spark, vocabulary_file(BYTE_RANKS)).round_trip(
        col("text")
    )
    encoded_docs = read_table(spark, data_dir, "documents").select(
        "doc_id", round_trip.alias("both")
    )
    ids_string = array_join(col("both.ids").cast("array<string>"), " ")
    return encoded_docs.select(
        "doc_id",
        F.size("both.ids").cast("long").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def long_repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 400+ bytes and return per-document counts and output hashes."""
    n_bytes = length(text_bytes()).cast("long")
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 90% of documents.

    The 10% holdout set is selected by a checksum of the id and includes all rows with a null id.
    """
    is_held_out = zeroifnull(crc32(col("doc_id").cast("string")) % FOLDS) == 0
    docs = read_table(spark, data_dir, "documents")
    scores = train_and_score(
        docs, ~is_held_out, output_dir or new_output_path(spark, "ngrams")
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])
