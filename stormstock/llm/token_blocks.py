"""Group documents into blocks of about a million word tokens for n-gram counting.

Words and n-grams are deduplicated within each block. This limits skew: even one that makes up a
third of the corpus produces only a single record per block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from stormstock.llm.columns import text_or_empty
from stormstock.llm.parcels import pack, unpack
from stormstock.llm.workers import sliced
from stormstock.session import SLICE_ROWS

# End-of-document token, also used as padding before a document's first word.
END = 0
UNKNOWN = 1
FIRST_WORD = 2

# ``tokens`` are indices into ``words``, whose first entry is the end token.
BLOCK = "doc_ids array<long>, documents binary, tokens binary, words binary"
_BLOCK_STATS = (
    "part long, number long, all_tokens long, train_tokens long, train_documents long"
)
_TEXT_BYTES_PER_ROW = 40


def build_hashed_blocks(docs: DataFrame, is_train: Column) -> DataFrame:
    """Build blocks of 64-bit hashed ``words``, with size statistics and a per-partition index."""
    block_bytes = _TEXT_BYTES_PER_ROW * SLICE_ROWS.of(docs.sparkSession)

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, batch in enumerate(sliced(batches, block_bytes)):
            block_key = {
                "part": [TaskContext.get().partitionId()],
                "number": [block_index],
            }
            yield pa.record_batch(block_key | _hash_batch(batch))

    texts = docs.select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        coalesce(is_train, lit(False)).cast("int").alias("learn"),
    )
    return texts.mapInArrow(build_blocks, f"{_BLOCK_STATS}, {BLOCK}")


@dataclass(frozen=True)
class Block:
    """A deserialised token block."""

    doc_ids: pa.Array
    lengths: np.ndarray
    learn: np.ndarray
    words: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> Block:
        """Deserialise the block in the first row of ``batch``."""
        packed = (batch[name][0].as_py() for name in ("documents", "words", "tokens"))
        (lengths, is_train), words, (tokens,) = map(unpack, packed)
        return cls(batch["doc_ids"][0].values, lengths, is_train, words, tokens)

    @property
    def starts(self) -> np.ndarray:
        """The position of each document's first token."""
        return np.cumsum(self.lengths) - self.lengths

    def learned(self, type_ids: np.ndarray, num_types: int) -> np.ndarray:
        """Count the occurrences of each token type in the training documents."""
        return np.bincount(
            type_ids[np.repeat(self.learn > 0, self.lengths)], minlength=num_types
        )

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-grams and the index of the n-gram ending at each token.

        The first field of ``words`` must hold the word ids.
        """
        ids, ranks = np.unique(self.words[0], return_inverse=True)
        ids_by_position = [ranks[self.tokens]]
        for _ in range(order - 1):
            previous_ids = np.roll(ids_by_position[0], 1)
            previous_ids[self.starts] = END
            ids_by_position.insert(0, previous_ids)
        ngrams, inverse = distinct_ngrams(ids_by_position)
        return ids[ngrams], inverse


def distinct_ngrams(
    ids_by_position: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the index of each input n-gram among them."""
    keys = np.zeros(len(ids_by_position[0]), np.int64)
    for word_ids in ids_by_position:
        radix = int(word_ids.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + word_ids
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    source_indices = np.empty(len(distinct_keys), np.int64)
    source_indices[inverse] = np.arange(len(inverse))
    return np.stack([word_ids[source_indices] for word_ids in ids_by_position]), inverse


def _hash_batch(batch: pa.RecordBatch) -> dict[str, object]:
    split = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
    # Leading or trailing whitespace produces empty strings, which do not count as words.
    is_word = pc.binary_length(split.values).to_numpy() > 0
    doc_offsets = np.append(0, np.cumsum(is_word))[split.offsets.to_numpy()]
    words = split.values.filter(is_word).cast(pa.binary()).dictionary_encode()
    vocabulary = [b"", *words.dictionary.to_pylist()]
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    lengths = np.diff(doc_offsets) + 1
    is_train = batch["learn"].to_numpy()
    return {
        "all_tokens": [lengths.sum()],
        "train_tokens": [lengths @ is_train],
        "train_documents": [is_train.sum()],
        "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
        "documents": [pack(lengths, is_train)],
        "tokens": [pack(np.insert(words.indices.to_numpy() + 1, doc_offsets[1:], END))],
        "words": [pack(hashes.view(np.int64))],
    }
