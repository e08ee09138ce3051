"""Score documents with a recurrent language model trained on the corpus itself.

The network (see ``recurrent``) predicts symbols. Each frequent word has a dedicated symbol. Other
words share a symbol by prefix and split its probability in proportion to their exact counts with
add-one smoothing, reserving one pseudo-count for unseen words. The model is therefore a
distribution over the entire vocabulary, however large, while the network size stays fixed.

Every training document is used. In each round, tasks train replicas of the network on random
partitions of that round's documents, and the replicas' parameters are averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    substring,
    when,
    xxhash64,
)

from saleslake.llm.batches import (
    binary_array,
    list_array,
    map_texts,
    offsets_and_bytes,
    sizes_to_offsets,
    slice_by_bytes,
    sum_vectors,
    make_text_udf,
    vector_of,
    vector_to_batch,
)
from saleslake.llm.columns import text_or_empty
from saleslake.llm.recurrent import EOS_ID, Network, NetworkShape, Trainer
from saleslake.llm.word_counts import count_words, most_frequent
from saleslake.llm.words import Words
from saleslake.operators.lookup import lookup
from saleslake.sources.scratch import Intermediates, materialize, cleanup_shuffle_files

# End-of-sequence (EOS) marker in the word counts. Real words are never empty.
_EOS_TOKEN = ""

# _UNK_ID is the fallback symbol for words with no other. _BOS_ID is the word prefix length in
# characters, not a symbol id.
_UNK_ID = 1
_BOS_ID = 2

_COUNTING_SLICE_BYTES = 8 << 20
_TRAINING_SLICE_BYTES = 16 << 20

# A task picks its number of parallel streams to make about this many updates, capped to fit memory.
_UPDATES, _MIN_STREAMS, _MAX_STREAMS = 100, 8, 384


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and training schedule."""

    shape: NetworkShape = NetworkShape()
    # Fraction of symbols dedicated to a single word.
    word_share: float = 0.7
    # Maximum number of words sent to tasks with their counts; the rest are looked up with a join.
    max_common_words: int = 1 << 18
    window: int = 16
    tokens_per_copy: int = 3_000_000
    # (share of documents, learning rate) per round. Short early rounds let the replicas converge
    # on common features before training independently for longer.
    rounds: tuple[tuple[int, float], ...] = (
        (1, 0.02),
        (3, 0.02),
        (6, 0.01),
        (6, 0.004),
    )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    settings: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Train on the documents that aren't ``held_out``, then score all documents.

    Each text is tokenized into ASCII-lowercased words followed by EOS. Returns one row per input
    row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under a unigram model with add-one
    smoothing) and ``score`` (log10 probability under the trained model).

    Null text is treated as empty and yields a single EOS token. Rows where ``held_out`` is null are
    used for training, as is every occurrence of a duplicate row. Both scores are 0 if there are no
    training rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(
        col("doc_id").cast("long"),
        held_out.eqNullSafe(True).alias("held_out"),
        text_or_empty(),
    )
    with Intermediates(spark) as intermediates:
        counts = materialize(
            count_words(
                rows.filter("NOT held_out"), _count_batch_words, _COUNTING_SLICE_BYTES
            )
        )
        cleanup_shuffle_files(spark)
        vocabulary = _Vocabulary.of(counts, settings)
        # Materialize so that retried tasks see the same generated row ids.
        encoded = materialize(
            vocabulary.encode(rows).withColumn("serial", monotonically_increasing_id())
        )
        parameters = _train(encoded.filter("NOT held_out"), vocabulary, settings)
        cleanup_shuffle_files(spark)

        score_symbols = partial(
            _symbol_scores, settings.shape, parameters, vocabulary.symbol_weights
        )
        n_tokens = (length("symbols") / 2).cast("long")
        scored = encoded.withColumns(
            {
                "n_tokens": n_tokens,
                "by_symbols": make_text_udf(score_symbols, "double")("symbols"),
            }
        ).join(_rare_word_sums(encoded, counts), "serial", "left")
        log_count_sum = col("common_score") + coalesce("rare_score", lit(0.0))
        log_normalizer = math.log10(vocabulary.n_tokens + vocabulary.n_words + 1)
        return intermediates.keep(
            scored.select(
                "doc_id",
                "held_out",
                "n_tokens",
                (col("n_common") + coalesce("n_rare_known", lit(0))).alias("n_known"),
                lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
                (log_count_sum - col("n_tokens") * log_normalizer).alias("base_score"),
                (
                    log_count_sum + (col("by_symbols") if vocabulary.n_tokens else 0)
                ).alias("score"),
            )
        )


@dataclass(frozen=True)
class _Vocabulary:
    """Training token totals and the bounded subset of word counts that is sent to tasks."""

    n_tokens: int
    n_words: int
    n_ends: int
    common_words: pa.Array  # sorted by descending frequency
    common_counts: np.ndarray
    n_own: (
        int  # number of common words with a dedicated symbol; ids start after _UNK_ID
    )
    beginnings: pa.Array  # word prefixes, whose symbol ids follow the dedicated symbols
    symbol_weights: np.ndarray  # sum of add-one smoothed word counts per symbol

    @classmethod
    def of(cls, counts: DataFrame, settings: LanguageModelConfig) -> "_Vocabulary":
        is_eos = col("word") == _EOS_TOKEN
        totals = counts.agg(
            F.sum("n"), count("*"), F.sum(when(is_eos, col("n")))
        ).first()
        n_tokens, n_words, n_eos = [total or 0 for total in totals]
        words = counts.filter(~is_eos)
        common = most_frequent(words, settings.max_common_words).toArrow()
        common = common.sort_by([("n", "descending"), ("word", "ascending")])

        n_free_symbols = settings.shape.n_symbols - _UNK_ID - 1
        top_words = common[: int(n_free_symbols * settings.word_share)]
        prefixes = (
            words.filter(~col("word").isin(top_words["word"].to_pylist()))
            .groupBy(substring("word", 1, _BOS_ID).alias("beginning"))
            .agg(F.sum(col("n") + 1).alias("weight"))
            .orderBy(desc("weight"), "beginning")
            .limit(n_free_symbols - len(top_words))
            .toArrow()
        )
        base_weights = [
            n_eos + 1,
            0,
            *(top_words["n"].to_numpy() + 1),
            *prefixes["weight"].to_numpy(),
        ]
        weights = np.zeros(settings.shape.n_symbols)
        weights[: len(base_weights)] = base_weights
        weights[_UNK_ID] = max(n_tokens + n_words - weights.sum(), 0) + 1
        weights[_UNK_ID + 1 + len(top_words) : len(base_weights)] += 1
        return cls(
            n_tokens=n_tokens,
            n_words=n_words,
            n_ends=n_eos,
            common_words=common["word"].combine_chunks(),
            common_counts=common["n"].to_numpy(),
            n_own=len(top_words),
            beginnings=prefixes["beginning"].combine_chunks(),
            symbol_weights=weights,
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Encode each text as 16-bit symbols, along with its common-token totals and rare words."""
        columns = "symbols binary, n_common long, common_score double, rare_words array<string>"
        return map_texts(
            rows, self._encoded, f"doc_id long, held_out boolean, {columns}", 4 << 20
        )

    def _encoded(self, batch: pa.RecordBatch) -> list:
        words = Words.of(pc.ascii_lower(batch["text"]))
        tokens = words.values.view(pa.string()).dictionary_encode()
        distinct = tokens.dictionary
        codes = tokens.indices.to_numpy()
        rank = _lookup_indices(distinct, self.common_words)
        prefix_idx = _lookup_indices(
            pc.utf8_slice_codeunits(distinct, 0, _BOS_ID), self.beginnings
        )
        fallback_ids = np.where(
            prefix_idx >= 0, _UNK_ID + 1 + self.n_own + prefix_idx, _UNK_ID
        )
        symbol_ids = np.where(
            (rank >= 0) & (rank < self.n_own), _UNK_ID + 1 + rank, fallback_ids
        )
        log_count = np.log10(np.append(self.common_counts, 0)[rank] + 1)

        offsets = sizes_to_offsets(words.counts)
        row_indices = np.repeat(np.arange(len(batch)), words.counts)
        symbols = np.insert(symbol_ids.astype(np.uint16)[codes], offsets[1:], EOS_ID)
        rare_positions = np.flatnonzero((rank < 0)[codes])
        rare_offsets = np.searchsorted(rare_positions, offsets)
        return [
            batch["doc_id"],
            batch["held_out"],
            binary_array(sizes_to_offsets(words.counts + 1), symbols),
            words.counts - np.diff(rare_offsets) + (self.n_ends > 0),
            np.bincount(row_indices, log_count[codes], len(batch))
            + math.log10(self.n_ends + 1),
            list_array(rare_offsets, distinct.take(codes[rare_positions])),
        ]


def _lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set.cast(values.type)).fill_null(-1).to_numpy()


def _count_batch_words(texts: pa.Array) -> list:
    words = Words.of(pc.ascii_lower(texts)).values.view(pa.string())
    return (
        pa.chunked_array([pa.repeat(_EOS_TOKEN, len(texts)), words])
        .value_counts()
        .flatten()
    )


def _rare_word_sums(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    """Aggregate exact rare-word counts per document. Frequent words are excluded from this join."""
    rare_words = encoded.select("serial", explode("rare_words").alias("word"))
    return (
        lookup(rare_words, counts, {"word": "word"}, "inner")
        .groupBy("serial")
        .agg(
            count("*").alias("n_rare_known"),
            F.sum(log10(col("n") + 1)).alias("rare_score"),
        )
    )


def _train(
    encoded: DataFrame, vocabulary: _Vocabulary, settings: LanguageModelConfig
) -> np.ndarray:
    parameters = Network.untrained(settings.shape, vocabulary.symbol_weights).vector
    bounds = sizes_to_offsets([share for share, _ in settings.rounds]).tolist()
    hashed = encoded.select("symbols", xxhash64("serial").alias("draw"))
    bucket = pmod("draw", lit(bounds[-1]))
    for round_idx, (share, learning_rate) in enumerate(settings.rounds):
        n_replicas = 1 + vocabulary.n_tokens * share // (
            bounds[-1] * settings.tokens_per_copy
        )
        texts = hashed.filter(
            (bucket >= bounds[round_idx]) & (bucket < bounds[round_idx + 1])
        )
        texts = texts.repartition(n_replicas, "draw").sortWithinPartitions("draw")
        train_replica = partial(_train_partition, parameters, settings, learning_rate)
        replicas = texts.mapInArrow(train_replica, "vector binary")
        weighted_sum = vector_of(
            sum_vectors(replicas, len(parameters) + 1).toArrow()["vector"][0]
        )
        if weighted_sum[-1]:
            parameters = weighted_sum[:-1] / weighted_sum[-1]
    return parameters


def _train_partition(
    parameters: np.ndarray,
    settings: LanguageModelConfig,
    learning_rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train a replica and yield one row, ``[*parameters, 1]`` scaled by the token count."""
    network = Network(settings.shape, parameters.copy())
    trainer = Trainer(network, learning_rate, settings.window)
    n_tokens = 0
    for batch in batches:
        for chunk in slice_by_bytes(batch["symbols"], _TRAINING_SLICE_BYTES):
            symbols = offsets_and_bytes(batch["symbols"][chunk])[1].view(np.uint16)
            n_streams = len(symbols) // (settings.window * _UPDATES)
            trainer.learn(symbols, min(max(n_streams, _MIN_STREAMS), _MAX_STREAMS))
            n_tokens += len(symbols)
    if n_tokens:
        yield vector_to_batch(np.append(network.vector.astype(float), 1) * n_tokens)


def _symbol_scores(
    shape: NetworkShape,
    parameters: np.ndarray,
    symbol_weights: np.ndarray,
    texts: pa.Array,
) -> pa.Array:
    """Return each text's log10 probability, excluding the word-count term added by the caller."""
    byte_offsets, data = offsets_and_bytes(texts)
    offsets = byte_offsets // 2
    symbols = data.view(np.uint16)
    log_likelihoods = Network(shape, parameters).log_likelihoods(
        symbols, np.diff(offsets)
    )
    log_normalizers = np.add.reduceat(
        np.log(np.maximum(symbol_weights, 1))[symbols], offsets[:-1]
    )
    return pa.array((log_likelihoods - log_normalizers) / math.log(10))
