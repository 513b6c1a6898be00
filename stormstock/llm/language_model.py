"""Score documents with a sharded n-gram model that is too large for a single machine.

The model stores every n-gram of its training documents in shards of bounded size. For each order,
each block of documents sends its distinct n-grams to their shards and receives their quantised
probabilities. During training, the same requests also carry the counts: a shard first writes its
trie, then serves lookups from the memory-mapped file as it would for any later corpus.

Smoothing is hierarchical Dirichlet (MacKay and Peto, 1995). With s the strength of the prior,

    P(word | context) = (count(context, word) + s P(word | shorter context)) / (count(context) + s)

and the unigram probability is (c + 0.1) / (N + 0.1 (V + 1)). The tries store the discounted
probability count(context, word) / (count(context) + s) and the backoff weight
s / (count(context) + s).

N-grams are partitioned by context, so a shard can compute context counts locally. A hot context
is salted across several shards, and its count comes from the previous order.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from stormstock.llm.columns import with_part_start
from stormstock.llm.ngram_trie import (
    PROBABILITY_OF_CODE,
    look_up,
    mmap_arrays,
    quantise,
    write_arrays,
    write_trie,
)
from stormstock.llm.parcels import (
    PARCELS,
    ShuffleRoute,
    opened,
    pack,
    plan_route,
    unpack,
)
from stormstock.llm.token_blocks import (
    BLOCK,
    END,
    FIRST_WORD,
    UNKNOWN,
    Block,
    distinct_ngrams,
    build_hashed_blocks,
)
from stormstock.scale.staging import StagedTable
from stormstock.session import SLICE_ROWS
from stormstock.sources.filesystem import Folder

_SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
_ADDRESSED_BLOCK = f"address long, {BLOCK}"
_PSEUDOCOUNT = 0.1
_TOKENS_PER_ROW = 4
_MAX_HOT_CONTEXTS = 1_000_000
# Reserved address for the statistics that a shard emits once it is built.
_STATS_ADDRESS = -1


def train_and_score(
    docs: DataFrame,
    is_train: Column,
    folder: str,
    order: int = 3,
    strength: float = 300.0,
) -> DataFrame:
    """Train on rows where ``is_train`` is true, save the model to a new folder and score all rows.

    Tokens are the words, with A to Z lowercased, plus one end token, so null or empty text has one
    token. Each output row has ``doc_id``, ``n_tokens``, the number of those seen in training
    (``n_known``), the total ``train_tokens``, and the log10 probability under the unigram model
    (``base_score``) and the full model (``score``). Both scores are 0 if there is no training data.
    """
    target = Folder(docs.sparkSession, folder)
    if order < 1 or strength <= 0:
        raise ValueError("The order and the strength must be positive.")
    if target.count("*"):
        raise FileExistsError(f"{folder} is not empty.")
    model, scores = _fit_and_score(
        docs, is_train, _Model(target.uri, order, strength, training=True)
    )
    settings = asdict(replace(model, uri="", training=False))
    target.create_text("model.json", json.dumps(settings))
    return scores


def score(docs: DataFrame, folder: str) -> DataFrame:
    """Score documents with a model saved by ``train_and_score``, returning the same columns."""
    source = Folder(docs.sparkSession, folder)
    model = _Model(**json.loads(source.read_text("model.json")) | {"uri": source.uri})
    return _fit_and_score(docs, lit(False), model)[1]


@dataclass(frozen=True)
class _Model:
    uri: str
    order: int
    strength: float
    training: bool
    shards: int = 0
    # A context is hot if its count exceeds this threshold.
    busy_count: int = 0
    train_documents: int = 0
    train_tokens: int = 0
    vocabulary_size: int = 0

    def shard_uri(self, order: int, shard: int) -> str:
        return f"{self.uri}/order-{order}/shard-{shard:08d}.bin"

    def busy_uri(self, order: int) -> str:
        return f"{self.uri}/order-{order}/busy-contexts.bin"


def _fit_and_score(
    docs: DataFrame, is_train: Column, model: _Model
) -> tuple[_Model, DataFrame]:
    spark = docs.sparkSession
    hashed = StagedTable.of(build_hashed_blocks(docs, is_train), "blocks")
    sums = [
        zeroifnull(F.sum(name))
        for name in ("all_tokens", "train_tokens", "train_documents")
    ]
    block_count, total_tokens, train_tokens, train_docs = hashed.rows.agg(
        count("*"), *sums
    ).first()
    if model.training:
        shard_count = math.ceil(total_tokens / (_TOKENS_PER_ROW * SLICE_ROWS.of(spark)))
        shard_count = max(shard_count, spark.sparkContext.defaultParallelism)
        hot_threshold = math.ceil(
            (train_tokens + 1) / min(4 * shard_count, _MAX_HOT_CONTEXTS)
        )
        model = replace(model, shards=shard_count, busy_count=hot_threshold)
        model = replace(model, train_documents=train_docs, train_tokens=train_tokens)
    request_route = plan_route(spark, model.shards)
    response_route = plan_route(spark, block_count)

    def query_shards(
        blocks: DataFrame, ask: Callable, handler: Callable
    ) -> StagedTable:
        """Send each block's requests to the shards and stage the responses and shard statistics."""
        requests = blocks.mapInArrow(
            partial(_build_requests, ask, request_route), PARCELS
        )
        all_shards = spark.range(model.shards).toDF("address").groupBy("address")
        shard_output = all_shards.cogroup(
            request_route.delivered(requests)
        ).applyInArrow(
            lambda shard, parcels: handler(
                response_route, shard["address"][0].as_py(), parcels
            ),
            PARCELS,
        )
        return StagedTable.of(shard_output, "answers")

    indexed = with_part_start(hashed.rows, lit(1))
    indexed = indexed.withColumn("address", col("part_start") + col("number"))
    words = query_shards(
        indexed,
        partial(_build_word_requests, model),
        partial(_handle_word_requests, model),
    )
    if model.training:
        model = replace(
            model, vocabulary_size=_record_shard_stats(model, 1, words.rows)
        )
    encoded = indexed.groupBy("address").cogroup(
        response_route.delivered(_filter_responses(words.rows))
    )
    encoded = encoded.applyInArrow(
        lambda row, ids: _with_word_ids(model, row, ids), _ADDRESSED_BLOCK
    )
    blocks = StagedTable.of(encoded, "blocks").rows
    hashed.discard()
    words.discard()

    responses = spark.range(0).select(
        col("id").alias("address"), lit(b"").alias("payload")
    )
    for order in range(2, model.order + 1):
        builder, handler = partial(_build_ngram_requests, model, order), partial(
            _handle_ngram_requests, model, order
        )
        shard_output = query_shards(blocks, builder, handler).rows
        if model.training:
            _record_shard_stats(model, order, shard_output)
        responses = responses.union(_filter_responses(shard_output))
    cogrouped = blocks.groupBy("address").cogroup(response_route.delivered(responses))
    return model, cogrouped.applyInArrow(
        lambda row, parcels: _score_block(model, row, parcels), _SCORES
    )


def _filter_responses(shard_output: DataFrame) -> DataFrame:
    return shard_output.filter(col("address") != _STATS_ADDRESS)


def _record_shard_stats(model: _Model, order: int, shard_output: DataFrame) -> int:
    """Save an order's frequent n-grams as the next order's hot contexts; return its n-gram count.

    The collected data is bounded: one size per shard and at most a million frequent n-grams.
    """
    stats = shard_output.filter(col("address") == _STATS_ADDRESS).toArrow()
    sizes, counts, *ngrams = opened(stats, order + 2)
    # Nothing follows the end token. As a context, it represents the start of a document.
    is_context = (counts > 0) & (ngrams[-1] != END)
    contexts = np.array([np.append(words[is_context], END) for words in ngrams])
    counts, hashes = np.append(counts[is_context], model.train_documents), _hash_ngrams(
        contexts
    )
    sort_idx = np.argsort(hashes)
    write_arrays(
        model.busy_uri(order + 1),
        [arr[sort_idx] for arr in (hashes, counts, *contexts)],
    )
    return int(sizes.sum())


def _build_shard_stats(
    model: _Model, ngrams: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack a header record with the shard's size, followed by its frequent n-grams and counts."""
    frequent = np.vstack([np.zeros_like(counts), counts, ngrams])[
        :, counts > model.busy_count
    ]
    records = np.insert(frequent, 0, 0, axis=1)
    records[0, 0] = len(counts)
    return pa.table(
        {"address": [_STATS_ADDRESS], "payload": [pack(records[0], *records)]}
    )


def _build_requests(
    ask: Callable, route: ShuffleRoute, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, address in enumerate(batch["address"].to_pylist()):
            shards, *fields = ask(Block.of(batch.slice(row_idx, 1)))
            yield from route.send(
                shards, np.full(len(shards), address), *fields
            ).to_batches()


def _restore_request_order(shards: np.ndarray, responses: np.ndarray) -> np.ndarray:
    """Reorder responses to match their requests.

    Each response must start with its shard id, and order must be preserved within each shard.
    """
    min_dtype = np.min_scalar_type(shards.max())
    request_idx, response_idx = (
        np.argsort(ids.astype(min_dtype), kind="stable")
        for ids in (shards, responses[0])
    )
    indices = np.empty_like(request_idx)
    indices[request_idx] = response_idx
    return responses[1:].take(indices, axis=1)


def _build_word_requests(model: _Model, block: Block) -> list[np.ndarray]:
    (hashes,) = block.words
    return [hashes % model.shards, block.learned(block.tokens, len(hashes)), hashes]


def _handle_word_requests(
    model: _Model, back: ShuffleRoute, shard: int, parcels: pa.Table
) -> pa.Table:
    """Return each word's id and count. Frequent words get lower ids, which pack more compactly."""
    senders, counts, hashes = opened(parcels, 3)
    hashes, inverse = np.unique(hashes, return_inverse=True)
    stats = []
    if model.training:
        counts = _sum_counts(inverse, counts, len(hashes))
        vocab = hashes[counts > 0]
        counts = counts[counts > 0]
        ids = (
            FIRST_WORD
            + shard
            + model.shards * np.argsort(np.argsort(-counts, kind="stable"))
        )
        write_arrays(model.shard_uri(1, shard), [vocab, ids, counts])
        stats.append(_build_shard_stats(model, ids, counts))
    vocab, ids, counts = mmap_arrays(model.shard_uri(1, shard))
    indices = np.searchsorted(vocab, hashes)
    indices = np.where(indices < np.searchsorted(vocab, hashes, "right"), indices, -1)[
        inverse
    ]
    results = np.append(ids, UNKNOWN)[indices], np.append(counts, 0)[indices]
    return pa.concat_tables(
        [back.send(senders, np.full(len(senders), shard), *results), *stats]
    )


def _with_word_ids(model: _Model, row: pa.Table, parcels: pa.Table) -> pa.Table:
    """Replace each word hash in the block with the word's id and count."""
    (hashes,) = unpack(row["words"][0].as_py())
    ids, counts = _restore_request_order(hashes % model.shards, opened(parcels, 3))
    ids[0] = END
    passthrough_cols = {
        name: row[name] for name in ("address", "doc_ids", "documents", "tokens")
    }
    return pa.table(passthrough_cols | {"words": [pack(ids, counts)]})


def _build_ngram_requests(model: _Model, order: int, block: Block) -> list[np.ndarray]:
    ngrams, inverse = block.grams(order)
    return [
        _assign_ngram_shards(model, ngrams),
        block.learned(inverse, ngrams.shape[1]),
        *ngrams,
    ]


def _handle_ngram_requests(
    model: _Model, order: int, back: ShuffleRoute, shard: int, parcels: pa.Table
) -> pa.Table:
    """Return each n-gram's quantised discounted probability and context backoff weight."""
    senders, counts, *word_columns = opened(parcels, order + 2)
    ngrams, inverse = distinct_ngrams(word_columns)
    uri, stats = model.shard_uri(order, shard), []
    if model.training:
        counts = _sum_counts(inverse, counts, ngrams.shape[1])
        stats.append(
            _build_trie(model, uri, ngrams.compress(counts > 0, 1), counts[counts > 0])
        )
    probs, backoffs = look_up(uri, ngrams)
    # A hot context is missing from this trie if all its training n-grams went to other shards.
    contexts, context_idx = _distinct_contexts(ngrams)
    hot_counts = _hot_context_counts(model, contexts)[context_idx]
    hot = np.flatnonzero(hot_counts)
    backoffs[hot] = quantise(model.strength / (hot_counts[hot] + model.strength))
    origin = np.full(len(senders), order), np.full(len(senders), shard)
    return pa.concat_tables(
        [back.send(senders, *origin, probs[inverse], backoffs[inverse]), *stats]
    )


def _build_trie(
    model: _Model, uri: str, ngrams: np.ndarray, counts: np.ndarray
) -> pa.Table:
    contexts, context_idx = _distinct_contexts(ngrams)
    local_counts = _sum_counts(context_idx, counts, contexts.shape[1])
    totals = (
        np.maximum(local_counts, _hot_context_counts(model, contexts)) + model.strength
    )
    probs = quantise(counts / totals[context_idx])
    backoffs = quantise(model.strength / totals)
    write_trie(uri, ngrams, probs, backoffs)
    return _build_shard_stats(model, ngrams, counts)


def _score_block(model: _Model, row: pa.Table, parcels: pa.Table) -> pa.Table:
    block = Block.of(row)
    responses = opened(parcels, 4)
    counts = block.words[1][block.tokens]
    smoothed_total = model.train_tokens + _PSEUDOCOUNT * (model.vocabulary_size + 1)
    probs = unigram_probs = (counts + _PSEUDOCOUNT) / smoothed_total
    for order in range(2, model.order + 1):
        ngrams, inverse = block.grams(order)
        codes = _restore_request_order(
            _assign_ngram_shards(model, ngrams), responses[1:, responses[0] == order]
        )
        discounted_probs, backoffs = PROBABILITY_OF_CODE[codes]
        probs = discounted_probs[inverse] + backoffs[inverse] * probs
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(counts > 0, block.starts, dtype=np.int64),
            "train_tokens": np.full(len(block.lengths), model.train_tokens),
            "base_score": np.add.reduceat(np.log10(unigram_probs), block.starts),
            "score": np.add.reduceat(np.log10(probs), block.starts),
        }
    )


def _assign_ngram_shards(model: _Model, ngrams: np.ndarray) -> np.ndarray:
    """Assign sorted n-grams to shards by context hash, salting hot contexts to reduce skew."""
    contexts, context_idx = _distinct_contexts(ngrams)
    shards = (_hash_ngrams(contexts) % model.shards)[context_idx]
    max_salts = (_hot_context_counts(model, contexts) // model.busy_count)[context_idx]
    hot = np.flatnonzero(max_salts)
    shards[hot] = (
        shards[hot] + _hash_ngrams(ngrams[-1:, hot]) % (max_salts[hot] + 1)
    ) % model.shards
    return shards


def _distinct_contexts(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct contexts of sorted n-grams and each n-gram's context index."""
    is_first = np.diff(ngrams[:-1], prepend=-1).any(axis=0)
    return ngrams[:-1].compress(is_first, 1), np.cumsum(is_first) - 1


def _hot_context_counts(model: _Model, contexts: np.ndarray) -> np.ndarray:
    """Return each context's count if it is hot, and 0 otherwise."""
    hashes, counts, *hot_contexts = mmap_arrays(model.busy_uri(len(contexts) + 1))
    indices = np.searchsorted(hashes[:-1], _hash_ngrams(contexts))
    is_hot = np.all(
        [stored[indices] == words for stored, words in zip(hot_contexts, contexts)],
        axis=0,
    )
    return counts[indices] * is_hot


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram."""
    hashes = np.zeros(ngrams.shape[1], np.int64)
    for words in ngrams:
        hashes = (hashes + words + 1) * 0x2545F4914F6CDD1D
        hashes ^= hashes >> 32
    return hashes


def _sum_counts(
    group_ids: np.ndarray, counts: np.ndarray, group_count: int
) -> np.ndarray:
    totals = np.zeros(group_count, np.int64)
    np.add.at(totals, group_ids, counts)
    return totals
