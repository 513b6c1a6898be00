"""Token files with random access by document, compressed with a shared dictionary.

A token file folder contains:

- ``dictionary.zstd``: a Zstandard dictionary trained on serialised token ids. It improves
  compression for documents that are too short to compress well on their own.
- ``part-NNNNNN.tok``: the dictionary's SHA-256, followed by one Zstandard frame per document,
  ordered by ``doc_id``. Each frame holds little-endian unsigned token ids.
- ``index/``: a Parquet table with each document's ``doc_id``, ``part``, byte ``offset`` and
  ``length``, ``n_tokens``, and global token offset (``start``).
- ``manifest.json``: the token id width and the dictionary's hash. It is written last.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    xxhash64,
)
from tokenizers import Tokenizer

from stormstock.llm.columns import text_or_empty, with_part_start
from stormstock.llm.workers import WorkerSingleton, sliced, slice_by_size
from stormstock.scale.staging import StagedTable
from stormstock.sources.filesystem import Folder
from stormstock.sources.task_files import new_file, open_file

_FRAMES = "doc_id long, part int, offset long, length long, n_tokens long, start long"
_BATCH_BYTES = 8 << 20
_WORD_CACHE_SIZE = 2_000_000


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` definition file and the end-of-document token id.

    Set ``by_word`` only for a tokenizer that discards whitespace. Encodings are then cached per
    word on each worker, which produces the same ids several times faster.
    """

    tokenizer_file: str
    end_id: int
    by_word: bool = False


@dataclass(frozen=True)
class DictionarySample:
    """Sampling settings for dictionary training. They affect file size but never the token ids.

    A document longer than ``chars_per_document`` contributes one slice, taken at a hash-based
    offset anywhere in its text.
    """

    documents: int = 2048
    chars_per_document: int = 4096
    dictionary_bytes: int = 110 * 1024


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    sample: DictionarySample = DictionarySample(),
) -> None:
    """Tokenize all documents and write them to a new folder of token files.

    A null or empty text is encoded as just the end token. Null ``doc_id`` values sort first, and
    rows with the same ``doc_id`` are all written, ordered by text. Retried tasks rewrite their files.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.count("*"):
        raise FileExistsError(f"{folder} is not empty.")
    tokenizer_json = Path(vocabulary.tokenizer_file).read_text(encoding="utf-8")
    max_id = max(
        vocabulary.end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
    )
    id_type = "<u2" if max_id < 1 << 16 else "<u4"
    encoder = WorkerSingleton(
        spark, lambda text: _Encoder(text, vocabulary, id_type), tokenizer_json
    )

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    dictionary = _train_dictionary(texts, encoder, sample)
    with new_file(f"{target.uri}/dictionary.zstd") as file:
        file.write(dictionary)

    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    write_part = partial(_write_part, target.uri, encoder, dictionary)
    frames = StagedTable.of(sorted_texts.mapInArrow(write_part, _FRAMES), "frames")
    index = with_part_start(frames.rows, col("n_tokens"))
    index = index.withColumn("start", col("part_start") + col("start")).drop(
        "part_start"
    )
    index.write.parquet(f"{folder}/index")
    frames.discard()
    manifest = {
        "id_type": id_type,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
    }
    target.create_text("manifest.json", json.dumps(manifest))


def read_token_files(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32).

    ``where`` filters the index so that only matching frames are read. Reading fails if a file was
    written with a different dictionary or a frame is corrupt.
    """
    source = Folder(spark, folder)
    manifest = json.loads(source.read_text("manifest.json"))
    with open_file(f"{source.uri}/dictionary.zstd") as file:
        dictionary = file.read()
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(f"The dictionary in {folder} is not the one in its manifest.")
    index = spark.read.schema(_FRAMES).parquet(f"{folder}/index")
    selected = index if where is None else index.filter(where)
    # Set the partition count explicitly: index rows are far smaller than the frames they point to.
    selected = selected.repartitionByRange(
        max(1, source.count("part-*.tok")), "part", "offset"
    )
    return selected.sortWithinPartitions("part", "offset").mapInArrow(
        partial(_read_frames, source.uri, dictionary, manifest["id_type"]),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class _Encoder:
    """Encodes texts as serialised token ids."""

    def __init__(self, tokenizer_json: str, vocabulary: Vocabulary, id_type: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = vocabulary.by_word
        self._id_type = id_type
        self._end = np.array(vocabulary.end_id, id_type).tobytes()
        self.id_bytes = len(self._end)
        self._words = pa.array([], pa.large_string())
        self._word_ids = self._encoded(self._words)

    def serialised(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as bytes, with the end token appended."""
        id_lists = (
            self._encoded_by_word(texts) if self._by_word else self._encoded(texts)
        )
        ids = id_lists.values.to_numpy().astype(self._id_type)
        offsets = id_lists.offsets.to_pylist()
        return [
            ids[start:stop].tobytes() + self._end for start, stop in pairwise(offsets)
        ]

    def _encoded(self, texts: pa.Array) -> pa.LargeListArray:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        id_lists = (encode(text).ids for text in texts.to_pylist())
        return pa.array(id_lists, pa.large_list(pa.uint32()))

    def _encoded_by_word(self, texts: pa.Array) -> pa.LargeListArray:
        split = pc.ascii_split_whitespace(texts)
        words = split.values.dictionary_encode()
        word_ids = self._remembered(words.dictionary.cast(pa.large_string())).take(
            words.indices
        )
        return pa.LargeListArray.from_arrays(
            word_ids.offsets.take(split.offsets), word_ids.values
        )

    def _remembered(self, distinct_words: pa.Array) -> pa.LargeListArray:
        """Look up each word's token ids in this worker's cache, encoding only the cache misses."""
        if len(self._words) > _WORD_CACHE_SIZE or self._words.nbytes > 8 * _BATCH_BYTES:
            self._words, self._word_ids = self._words[:0], self._word_ids[:0]
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays([self._word_ids, self._encoded(new_words)])
        return self._word_ids.take(cache_indices)


def _train_dictionary(
    texts: DataFrame, encoder: WorkerSingleton, sample: DictionarySample
) -> bytes:
    @arrow_udf("binary")
    def encode_texts(batch: pa.Array) -> pa.Array:
        return pa.array(encoder.get().serialised(batch), pa.binary())

    stride = max(1, math.ceil(texts.count() / sample.documents))
    sampled = texts.filter(xxhash64("doc_id") % stride == 0)
    num_offsets = greatest(length("text") - sample.chars_per_document + 1, lit(1))
    start = (pmod(xxhash64("doc_id", "text"), num_offsets) + 1).cast("int")
    sampled = sampled.select(
        substring("text", start, sample.chars_per_document).alias("text")
    )
    rows = sampled.limit(sample.documents).select(encode_texts("text")).collect()
    samples = sorted(bytes(row[0]) for row in rows)
    try:
        return zstandard.train_dictionary(
            sample.dictionary_bytes, samples, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few documents to train on. Fall back to a raw-content dictionary of their token ids.
        return b"".join(samples)[: sample.dictionary_bytes].rjust(8, b"\0")


def _part_uri(folder: str, partition_id: int) -> str:
    return f"{folder}/part-{partition_id:06d}.tok"


def _write_part(
    folder: str,
    encoder: WorkerSingleton,
    dictionary: bytes,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition to a part file and yield its index rows, with file-relative offsets."""
    batches = sliced(batches, _BATCH_BYTES)
    if (first_batch := next(batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    header = hashlib.sha256(dictionary).digest()
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    byte_offset, token_offset = len(header), 0
    with new_file(_part_uri(folder, partition_id)) as file:
        file.write(header)
        for batch in chain([first_batch], batches):
            encoded_docs = encoder.get().serialised(batch["text"])
            frames = list(map(compressor.compress, encoded_docs))
            file.write(b"".join(frames))
            lengths = np.array(list(map(len, frames)))
            token_counts = (
                np.array(list(map(len, encoded_docs))) // encoder.get().id_bytes
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(batch), partition_id, np.int32),
                    "offset": byte_offset + np.cumsum(lengths) - lengths,
                    "length": lengths,
                    "n_tokens": token_counts,
                    "start": token_offset + np.cumsum(token_counts) - token_counts,
                }
            )
            byte_offset, token_offset = (
                byte_offset + lengths.sum(),
                token_offset + token_counts.sum(),
            )


def _read_frames(
    folder: str, dictionary: bytes, id_type: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    header = hashlib.sha256(dictionary).digest()
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))

    def read_documents(file: pa.NativeFile, rows: pa.RecordBatch) -> pa.RecordBatch:
        frames = map(
            file.read_at, rows["length"].to_pylist(), rows["offset"].to_pylist()
        )
        id_lists = [
            np.frombuffer(decompressor.decompress(frame), id_type) for frame in frames
        ]
        return pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "start": rows["start"],
                "n_tokens": list(map(len, id_lists)),
                "ids": [ids.astype("<u4").tobytes() for ids in id_lists],
            }
        )

    for batch in batches:
        for partition_id in batch["part"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["part"], partition_id))
            with open_file(_part_uri(folder, partition_id)) as file:
                if file.read_at(len(header), 0) != header:
                    raise ValueError(
                        f"{_part_uri(folder, partition_id)} needs another dictionary."
                    )
                for chunk in slice_by_size(
                    rows, rows["length"].to_numpy(), _BATCH_BYTES // 4
                ):
                    yield read_documents(file, chunk)
