"""Read corpus tables from a data directory and locate vocabulary files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stormstock.session import configure
from stormstock.sources.filesystem import Folder

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}

# Cap Arrow batches by bytes rather than only by row count, since one row may hold a whole book.
_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "8000000")
# A Parquet file up to this size may be a single row group, which is read by a single task.
_ROW_GROUP_BYTES = 128 << 20


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings and a default Arrow batch size suited to long texts."""
    configure(spark).conf.set(_BATCH_BYTES[0], spark.conf.get(*_BATCH_BYTES))
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning a single small file so that all cores are used."""
    path = f"{data_dir}/{name}.parquet"
    df = configure_session(spark).read.schema(SCHEMAS[name]).parquet(path)
    source = Folder(spark, path)
    if source.is_file() and source.size() <= _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)
