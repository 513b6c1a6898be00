"""Corpus preprocessing pipeline: filter, clean, deduplicate, decontaminate and tokenize documents.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns. Each
stage's output is materialized as Parquet and read back by the next, so executor loss never causes
a completed stage to be recomputed.

Every stage accepts arbitrary rows, as described in ``stormstock.llm``. The first stage rejects null
and empty text, and the third removes duplicate rows. Other columns pass through unchanged.

To run it as a job: ``spark-submit corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from stormstock.llm.bpe import BytePairCodec
from stormstock.llm.decontamination import drop_leaked
from stormstock.llm.line_dedup import remove_boilerplate
from stormstock.llm.quality import judge_quality
from stormstock.llm.queries import BYTE_RANKS
from stormstock.llm.simhash import drop_near_duplicates
from stormstock.llm.tables import configure_session, read_table, vocabulary_file
from stormstock.scale.staging import StagedTable
from stormstock.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and remove overly frequent lines from the rest."""
    configure_session(spark)
    return _unwrap_with_clean_text(judge_quality(_wrap_row(docs)).filter("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines without dropping any documents."""
    configure_session(spark)
    return _unwrap_with_clean_text(remove_boilerplate(_wrap_row(docs)))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (SimHash Hamming distance <= 3)."""
    configure_session(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def byte_pair_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and whether decoding restores its text."""
    codec = BytePairCodec(configure_session(spark), vocabulary_file(BYTE_RANKS))
    text = coalesce("text", lit("")).cast("binary")
    return docs.select(
        "doc_id", text.alias("text"), codec.round_trip(text).alias("both")
    ).select(
        "doc_id",
        "both.ids",
        size("both.ids").cast("long").alias("n_tokens"),
        (col("both.decoded") == col("text")).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("byte_pair_encoding", byte_pair_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a data folder and return the token ids of the remaining documents."""
    docs = read_table(spark, sf_dir, "documents")
    previous_table = None
    for name, stage in STAGES:
        staged_table = StagedTable.of(stage(spark, docs, sf_dir), name)
        if previous_table:
            previous_table.discard()
        docs = staged_table.rows
        previous_table = staged_table
    return docs


def _wrap_row(docs: DataFrame) -> DataFrame:
    """Select the line operators' inputs and nest the full row to avoid column name collisions."""
    return docs.select("text", "source", struct("*").alias("row"))


def _unwrap_with_clean_text(cleaned_df: DataFrame) -> DataFrame:
    row = col("row").withField("text", col("clean_text"))
    if "n_chars" in cleaned_df.schema["row"].dataType.names:
        cleaned_length = when(col("n_removed_lines") > 0, length("clean_text"))
        row = row.withField("n_chars", cleaned_length.otherwise(col("row.n_chars")))
    return cleaned_df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "data", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)
