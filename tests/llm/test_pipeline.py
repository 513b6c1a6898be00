from __future__ import annotations

from random import Random

import corpus_pipeline
from stormstock.llm.bpe import read_ranks
from stormstock.llm.queries import BYTE_RANKS
from stormstock.llm.tables import vocabulary_file
from tests.llm.corpora import (
    make_document_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.frames import collect_dicts


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = Random(1)
    clean_texts = [generate_text(rng, 40) for _ in range(70)]
    benchmark_text = generate_text(rng, 20)
    original = generate_text(rng, 900)
    texts = [f"{text}\nAll rights reserved" for text in clean_texts[:60]]
    texts += [f"Read more\n{text}" for text in clean_texts[60:]]
    texts += [
        original,
        original,
        f"{original} su",
        f"{clean_texts[0]} {benchmark_text}",
        "too short",
    ]
    input_dir = write_corpus(tmp_path, make_document_rows(texts), [(1, benchmark_text)])

    tokens_by_rank = {
        rank: token for token, rank in read_ranks(vocabulary_file(BYTE_RANKS)).items()
    }
    rows = collect_dicts(corpus_pipeline.run(spark, input_dir))
    decoded = {
        row["doc_id"]: b"".join(map(tokens_by_rank.get, row["ids"])).decode()
        for row in rows
    }
    assert decoded == dict(enumerate([*clean_texts, original])) and len(rows) == len(
        decoded
    )
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["ids"]) for row in rows
    )


def test_filter_stages_preserve_schema_of_edge_case_documents(
    spark, awkward_corpus, tmp_path
):
    docs = with_conflicting_columns(
        spark.read.parquet(f"{awkward_corpus}/documents.parquet")
    )
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs, awkward_corpus).write.parquet(str(tmp_path / name))
        docs, previous_docs = spark.read.parquet(str(tmp_path / name)), docs
        assert docs.dtypes == previous_docs.dtypes
    rows = collect_dicts(docs)
    assert rows and all(row["n_chars"] == len(row["text"]) for row in rows)
    assert {(row["KEPT"], row["clean_text"]) for row in rows} == {("theirs", "theirs")}
    assert encode(spark, docs, awkward_corpus).filter("round_trips").count() == len(
        rows
    )


def test_every_stage_handles_unfiltered_edge_case_rows(
    spark, awkward_corpus, tight_limits
):
    docs = spark.read.parquet(f"{awkward_corpus}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert (
            0 < len(collect_dicts(stage(spark, docs, awkward_corpus))) <= docs.count()
        )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
