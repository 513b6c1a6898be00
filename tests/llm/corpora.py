"""Test corpora. All text is synthetic, and any malformed data is intentional."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support.frames import create_arrow_table, create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"
PAGES_SCHEMA = "page_id bigint, url string, html string"

_SYLLABLES = "ka lo mi ne su tor vel dra ish um é ñö ß".split()
# Names of the operators' temporary columns, plus names that need special quoting.
_CONFLICTING_COLUMNS = (
    "_key _value _unit _run _leads _leaked _document batch before bytes col count document "
    "fingerprint form group host KEPT learn line member n_words page part pos row run shard slot "
    "start clean_text kept_bytes a.b c`d"
).split()


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random single-character insertions, deletions or substitutions."""
    for _ in range(num_edits):
        pos, (inserted, deleted) = rng.randrange(len(text)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        text = text[:pos] + "x" * inserted + text[pos + deleted :]
    return text


def make_document_row(doc_id, text, source="site", lang="en") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_document_rows(texts, source="site", start_id=0) -> list[tuple]:
    return [
        make_document_row(doc_id, text, source)
        for doc_id, text in enumerate(texts, start_id)
    ]


def documents(spark, rows):
    return create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def with_conflicting_columns(df):
    return df.select("*", *[lit("theirs").alias(name) for name in _CONFLICTING_COLUMNS])


def make_edge_case_benchmark() -> list[tuple]:
    rng = Random(1)
    first, second, third = (generate_text(rng, num_words) for num_words in (20, 70, 25))
    return [
        (1, first),
        (1, first),
        (2, second),
        (None, third),
        (4, None),
        (5, ""),
        (6, "ka"),
    ]


def make_edge_case_documents() -> list[tuple]:
    """Build edge-case document rows.

    Covers nulls in every column, duplicate rows and IDs, exact and near-duplicate texts, shared
    lines and leaked benchmark items.
    """
    rng = Random(2)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 90)
    items = make_edge_case_benchmark()
    texts = [
        None,
        "",
        " \t\n",
        "\n\n",
        "ka",
        "Ka LO",
        "ka lo mi",
        "a\0b \0",
        "ÉCOLE école",
    ]
    texts += [
        "a\N{NO-BREAK SPACE}b\x1cc\x0bd\re 😀 字 it's <|endoftext|> #|&",
        "word " * 120,
    ]
    texts += [original, original, original.upper(), f"{original} su", f"um {original}"]
    texts += [
        f"{generate_text(rng, 20)} {passage} {generate_text(rng, 20)}" for _ in range(4)
    ]
    texts += [f"{generate_text(rng, 9)} {items[i][1].upper()} ne" for i in (0, 2, 3)]
    texts += ["one two\nthree\none two\n \n \none two " + generate_text(rng, 30)]
    rows = make_document_rows(texts)
    boilerplate_texts = [
        f"Page {n} of  60\n{generate_text(rng, 4 + n % 12)}\n\nSIGN in\r"
        for n in range(60)
    ]
    rows += make_document_rows(boilerplate_texts, "busy", 100)
    rows += make_document_rows(
        [f"no host\n{generate_text(rng, 12)}" for _ in range(6)], None, 200
    )
    duplicate_row = make_document_row(300, generate_text(rng, 80))
    rows += [
        duplicate_row,
        duplicate_row,
        make_document_row(300, generate_text(rng, 15), lang=None),
    ]
    rows += [
        make_document_row(None, original),
        make_document_row(None, generate_text(rng, 15)),
        (None,) * 5,
    ]
    return [
        *rows,
        make_document_row(-(2**63), generate_text(rng, 11)),
        (2**63 - 1, "ka su", "de", "site", -4),
    ]


def write_corpus(folder: Path, docs=(), benchmark=(), pages=()) -> str:
    tables = {
        "documents": (DOCUMENTS_SCHEMA, docs),
        "benchmark": (BENCHMARK_SCHEMA, benchmark),
    }
    for name, (schema, rows) in (tables | {"pages": (PAGES_SCHEMA, pages)}).items():
        pq.write_table(create_arrow_table(schema, rows), folder / f"{name}.parquet")
    return str(folder)
