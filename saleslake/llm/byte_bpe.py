"""Byte-level byte-pair encoding (BPE) and decoding as Spark expressions.

Spark higher-order functions apply the ranked merges to each word's bytes; Python only pre-tokenizes
text into words. The most frequent words, up to a fixed limit, are encoded once and sent to the
tasks as a lookup table. Rare words are encoded inline at each occurrence. Only word counts are
shuffled, never the text, and a high-frequency word contributes just one row per task.
"""

import base64
import heapq
import json
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    crc32,
    flatten,
    from_json,
    get,
    length,
    lit,
    shiftleft,
    transform,
    when,
)

from saleslake.llm.batches import (
    binary_array,
    list_array,
    map_texts,
    offsets_and_bytes,
    sizes_to_offsets,
)
from saleslake.llm.chunks import BLOCK_BYTES, Chunks, split_selected
from saleslake.llm.columns import let, text_or_empty
from saleslake.llm.word_counts import count_words, most_frequent
from saleslake.sources.scratch import Intermediates, materialize

# Merging is quadratic in word length, so words longer than this are split first.
MAX_FOLDED_BYTES = 512

# Spark map lookups are linear scans, so ranks are hashed into a literal array of this many maps.
_RANK_BUCKETS = 1 << 15

# Each subword is bit-packed into one integer: the rank of merging it with the next subword in the
# high bits, and its start offset in the low bits.
_START_BITS = 12
_NO_RANK = (1 << 31 - _START_BITS) - 1


@dataclass(frozen=True)
class BytePairEncoding:
    """A byte-level BPE vocabulary in which a token's rank is both its id and its merge priority."""

    ranks: Mapping[bytes, int]

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary has a token for each of the 256 bytes"
            )
        if self.size > _NO_RANK or max(map(len, self.ranks)) > MAX_FOLDED_BYTES:
            raise ValueError("The vocabulary has too many or too long tokens")

    @classmethod
    def from_file(cls, path: str) -> "BytePairEncoding":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in filter(None, entries)
            }
        )

    @property
    def size(self) -> int:
        return max(self.ranks.values()) + 1

    def encode(self, docs: DataFrame, max_common_words: int = 1 << 20) -> DataFrame:
        """Return ``doc_id`` and ``token_ids`` for every input row, including duplicates.

        Each match of the split pattern is encoded independently, with no special tokens. Null or
        empty text yields no token ids, and a null ``doc_id`` stays null. Other columns are ignored.
        ``max_common_words`` trades task memory for compute and does not affect the result.
        """
        spark = docs.sparkSession
        texts = docs.select(col("doc_id").cast("long"), text_or_empty())
        with Intermediates(spark):
            counts = materialize(
                count_words(texts, partial(_count_batch_words, self.ranks), BLOCK_BYTES)
            )
            words = most_frequent(counts, max_common_words)
            ids = let(
                self._rank_map(), lambda ranks: _WordEncoder(col("word"), ranks).ids()
            )
            repartitioned = words.repartition(spark.sparkContext.defaultParallelism)
            lookup = repartitioned.select("word", ids.alias("ids")).toArrow()

        segments = map_texts(
            texts,
            partial(
                _segment_texts,
                self.ranks,
                *[column.combine_chunks() for column in lookup.columns]
            ),
            "doc_id long, runs array<struct<ids: array<int>, rare_word: string>>",
            BLOCK_BYTES,
        )

        def encode_segments(ranks: Column) -> Column:
            def encode_segment(segment: Column) -> Column:
                rare_ids = let(
                    segment["rare_word"], lambda word: _WordEncoder(word, ranks).ids()
                )
                return when(segment["rare_word"].isNull(), segment["ids"]).otherwise(
                    rare_ids
                )

            return transform("runs", encode_segment)

        token_ids = flatten(let(self._rank_map(), encode_segments))
        return segments.select("doc_id", token_ids.alias("token_ids"))

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to bytes, skipping out-of-vocabulary ids."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return _concat_token_bytes(
            token_ids, [tokens.get(rank, b"") for rank in range(self.size)]
        )

    def serialize(self, token_ids: Column | str) -> Column:
        """Serialize token ids as little-endian uint32, the format that training jobs read."""
        return _concat_token_bytes(
            token_ids, [rank.to_bytes(4, "little") for rank in range(self.size)]
        )

    def _rank_map(self) -> Column:
        """Build the bucketed map from Latin-1 token to rank, which the optimizer constant-folds."""
        buckets = [{} for _ in range(_RANK_BUCKETS)]
        for token, rank in self.ranks.items():
            key = token.decode("latin-1")
            buckets[zlib.crc32(key.encode()) % _RANK_BUCKETS][key] = rank
        return from_json(lit(json.dumps(buckets)), "array<map<string, int>>")


@dataclass(frozen=True)
class _WordEncoder:
    """Builds expressions that encode one word, given as a Latin-1 string (one character per byte).

    The merge state is an array of bit-packed subwords (``parts``). Its minimum is the next merge:
    the lowest rank, with ties going to the leftmost. Sentinels at both ends of the word ensure that
    every subword has neighbours.
    """

    word: Column
    rank_map: Column

    def ids(self) -> Column:
        word_rank = self._rank(self.word)
        return when(word_rank.isNotNull(), array(word_rank)).otherwise(
            let(length(self.word), self._fold)
        )

    def _fold(self, n_bytes: Column) -> Column:
        def pack_part(start: Column, end: Column) -> Column:
            in_bounds = (start > 0) & (end <= n_bytes + 1)
            rank = coalesce(
                when(in_bounds, self._rank_between(start, end)), lit(_NO_RANK)
            )
            return shiftleft(rank, _START_BITS).bitwiseOR(start)

        def merge_at(parts: Column, pos: Column) -> Column:
            """Merge the subword at ``pos`` into its predecessor and re-rank the two before it."""

            def update_part(part: Column, i: Column) -> Column:
                reranked = pack_part(_start_offset(part), _start_offset(parts[i + 3]))
                return (
                    when(i >= pos, parts[i + 1])
                    .when(i + 2 < pos, part)
                    .otherwise(reranked)
                )

            return transform(F.slice(parts, 1, F.size(parts) - 1), update_part)

        def merge_best_pair(parts: Column, _step: Column) -> Column:
            # When no merges remain, the leading sentinel is the minimum.
            best = array_position(parts, array_min(parts)).cast("int")
            return let(
                best, lambda pos: when(pos > 1, merge_at(parts, pos)).otherwise(parts)
            )

        def to_token_ids(parts: Column) -> Column:
            return transform(
                F.slice(parts, 2, F.size(parts) - 3),
                lambda part, i: self._rank_between(
                    _start_offset(part), _start_offset(parts[i + 2])
                ),
            )

        placeholders = array_repeat(lit(0), n_bytes + 3)
        initial_parts = transform(
            placeholders, lambda _, start: pack_part(start, start + 2)
        )
        steps = array_repeat(lit(0), n_bytes - 1)
        return aggregate(steps, initial_parts, merge_best_pair, to_token_ids)

    def _rank_between(self, start: Column, end: Column) -> Column:
        return let(self.word.substr(start, end - start), self._rank)

    def _rank(self, token: Column) -> Column:
        bucket = crc32(token.cast("binary")).bitwiseAND(_RANK_BUCKETS - 1)
        return self.rank_map[bucket][token]


def _start_offset(part: Column) -> Column:
    return part.bitwiseAND((1 << _START_BITS) - 1)


def _concat_token_bytes(
    token_ids: Column | str, bytes_by_id: Sequence[bytes]
) -> Column:
    """Concatenate the bytes for each token id. Casts between binary and string are lossless."""
    lookup_json = json.dumps(
        [base64.b64encode(value).decode() for value in bytes_by_id]
    )
    lookup = from_json(lit(lookup_json), "array<binary>").cast("array<string>")
    return array_join(transform(token_ids, lambda rank: get(lookup, rank)), "").cast(
        "binary"
    )


def _split_chunks_into_words(
    ranks: Mapping[bytes, int], chunks: Chunks
) -> pa.ListArray:
    """Split each distinct chunk into Latin-1 words no longer than ``MAX_FOLDED_BYTES``."""
    words = chunks.words()
    too_long = pc.greater(pc.binary_length(words.values), MAX_FOLDED_BYTES)
    parts = split_selected(
        words.values, too_long, partial(_split_long_word, ranks=ranks)
    )
    return list_array(parts.offsets.take(words.offsets), _decode_latin1(parts.values))


def _decode_latin1(values: pa.BinaryArray) -> pa.StringArray:
    offsets, data = offsets_and_bytes(values)
    utf8_data = np.frombuffer(data.tobytes().decode("latin-1").encode(), np.uint8)
    return binary_array(
        offsets + sizes_to_offsets(data > 127)[offsets], utf8_data
    ).view(pa.string())


def _count_batch_words(ranks: Mapping[bytes, int], texts: pa.Array) -> list:
    chunks = Chunks.of(texts)
    words = _split_chunks_into_words(ranks, chunks)
    encoded = words.values.dictionary_encode()
    counts = np.bincount(
        encoded.indices, np.repeat(chunks.counts(), words.value_lengths())
    )
    return [encoded.dictionary, counts]


def _segment_texts(
    ranks: Mapping[bytes, int],
    common: pa.Array,
    common_ids: pa.Array,
    batch: pa.RecordBatch,
) -> list:
    """Split each text into segments: a rare word, or the token ids of consecutive common words."""
    chunks = Chunks.of(batch["text"])
    by_chunk = _split_chunks_into_words(ranks, chunks)
    words, results = by_chunk.values, []
    ids_by_word = common_ids.take(pc.index_in(words, common))
    for codes in chunks.expand(
        list_array(by_chunk.offsets, np.arange(len(words), dtype=np.int32))
    ):
        ids = ids_by_word.take(codes.values)
        is_rare = ids.is_null().to_numpy(zero_copy_only=False)
        rare_indices = np.flatnonzero(is_rare)
        bounds = np.unique(
            np.concatenate([codes.offsets, rare_indices, rare_indices + 1])
        )
        rare_words = pc.if_else(
            is_rare[bounds[:-1]], words.take(codes.values.take(bounds[:-1])), None
        )
        segments = pa.StructArray.from_arrays(
            [list_array(ids.offsets.take(bounds), ids.values), rare_words],
            ["ids", "rare_word"],
        )
        results.append(list_array(np.searchsorted(bounds, codes.offsets), segments))
    return [batch["doc_id"], pa.concat_arrays(results)]


def _split_long_word(word: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Split a long word at its token boundaries using heap-based BPE in O(n log n)."""
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int | None, end: int | None) -> None:
        if start is not None and end is not None and word[start:end] in ranks:
            heapq.heappush(heap, (ranks[word[start:end]], start, end))

    for start in range(len(word) - 1):
        push_candidate(start, start + 2)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = end_by_start.get(start)
        if end_by_start.get(middle) == end:
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start_by_end.get(start), end)
            push_candidate(start, end_by_start.get(end))
    return [word[start:end] for start, end in end_by_start.items()]
