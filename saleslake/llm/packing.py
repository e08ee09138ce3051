"""Pack tokenized documents into as few training sequences as possible, avoiding needless truncation.

Based on Ding et al., "Fewer truncations improve language modeling" (ICML 2024). The packing plan
depends only on the histogram of piece lengths; a join then assigns each piece to a slot.
"""

import json
from collections import Counter
from functools import partial
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from saleslake.llm.batches import (
    binary_array,
    list_array,
    map_texts,
    offsets_and_bytes,
    sizes_to_offsets,
    parent_indices_and_positions,
)
from saleslake.llm.chunks import BLOCK_BYTES, Chunks
from saleslake.llm.columns import text_or_empty
from saleslake.llm.configuration_lp import Configuration, plan_sequences
from saleslake.sources.scratch import materialize

# Salt the per-length ranking to avoid skew: a third of all pieces may have the same length.
_SALT_BUCKETS = 512

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_NON_PRINTABLE_BYTES] = 256 + np.arange(len(_NON_PRINTABLE_BYTES))


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start``, ``length`` and ``token_ids`` as
    little-endian unsigned 32-bit integers. Only a document's first piece may be shorter than the
    capacity. A null or empty text yields one piece containing only ``end_id``. Null ids and
    duplicate rows are processed normally, and other columns are ignored.

    ``tokenizer_file`` must define a byte-level BPE tokenizer. Special token strings in the input
    are tokenized as ordinary text.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    _require_byte_level(json.loads(definition))
    return map_texts(
        docs.select(col("doc_id").cast("long"), text_or_empty()),
        partial(
            _tokenize_batch, definition=definition, capacity=capacity, end_id=end_id
        ),
        "doc_id long, piece int, start long, length long, token_ids binary",
        BLOCK_BYTES,
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, replacing any columns with those names.

    Each row's ``length`` must be between 1 and ``capacity``. Pieces in a sequence are contiguous
    from offset 0. Duplicate rows get separate slots, and empty input produces empty output.
    """
    # Materialize so that the generated row ids stay stable across task retries.
    indexed_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("piece"),
            "length",
            monotonically_increasing_id().alias("serial"),
        )
    )
    plan = plan_sequences(_histogram(indexed_pieces, capacity))
    slots = pieces.sparkSession.createDataFrame(_build_slot_table(plan))
    slot_idx = col("rank") - col("first_rank")
    join_condition = (
        (col("length") == col("slot_length"))
        & (slot_idx >= 0)
        & (slot_idx < col("n_slots"))
    )
    # Safe to broadcast: a plan has a few configurations per length, regardless of the piece count.
    return (
        _with_rank_in_length(indexed_pieces)
        .join(broadcast(slots), join_condition)
        .select(
            "piece.*",
            expr("first_sequence + (rank - first_rank) div per_sequence").alias(
                "sequence_id"
            ),
            (
                col("first_offset") + slot_idx % col("per_sequence") * col("length")
            ).alias("offset"),
        )
    )


def _histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces don't have a length from 1 to {capacity}"
        )
    return histogram


def _build_slot_table(plan: Counter[Configuration]) -> pa.Table:
    """Map piece ranks to sequences and offsets, with one row per configuration and length."""
    column_names = "slot_length first_rank n_slots per_sequence first_sequence first_offset".split()
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for configuration, n_sequences in sorted(plan.items()):
        offset = 0
        for length, per_sequence in Counter(configuration).items():
            rows.append(
                (
                    length,
                    assigned_counts[length],
                    per_sequence * n_sequences,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += per_sequence * n_sequences
            offset += per_sequence * length
        sequence_id += n_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )


def _with_rank_in_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based rank per length: rank within each salt bucket, then add its offset."""
    group_keys = ["length", "salt"]
    salted = pieces.withColumn("salt", pmod(xxhash64("serial"), lit(_SALT_BUCKETS)))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    bucket_sizes = salted.groupBy(group_keys).count()
    bucket_offsets = bucket_sizes.select(
        *group_keys, (running_total - col("count")).alias("earlier")
    )
    rank_in_bucket = (
        row_number().over(Window.partitionBy(group_keys).orderBy("serial")) - 1
    )
    return salted.join(bucket_offsets, group_keys).withColumn(
        "rank", col("earlier") + rank_in_bucket
    )


def _require_byte_level(definition: dict) -> None:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = [
        token for token in definition.get("added_tokens", []) if not token["special"]
    ]
    preserves_text = not (
        definition.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or added_tokens
    )
    if not (
        preserves_text
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(
            "Only byte-level tokenizers that leave the text as it is are supported"
        )


def _tokenize_batch(
    batch: pa.RecordBatch, definition: str, capacity: int, end_id: int
) -> list:
    chunks = Chunks.of(batch["text"])
    ids_by_text = pa.concat_arrays(chunks.expand(_tokenize_chunks(chunks, definition)))
    ids = np.insert(
        ids_by_text.values.to_numpy(), ids_by_text.offsets.to_numpy()[1:], end_id
    )
    n_tokens = ids_by_text.value_lengths().to_numpy().astype(np.int64) + 1

    n_pieces = -(-n_tokens // capacity)
    doc_idx, piece_idx = parent_indices_and_positions(n_pieces)
    end = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
    length = np.minimum(end, capacity)
    token_ids = binary_array(sizes_to_offsets(length), ids.astype("<u4", copy=False))
    return [batch["doc_id"].take(doc_idx), piece_idx, end - length, length, token_ids]


def _tokenize_chunks(chunks: Chunks, definition: str) -> pa.ListArray:
    """Return the token ids of each distinct chunk, tokenizing each distinct word only once."""
    tokenizer = Tokenizer.from_str(definition)
    words = chunks.words()
    encoded = words.values.dictionary_encode()
    word_offsets, word_bytes = offsets_and_bytes(encoded.dictionary)
    byte_level_text = (
        np.insert(_BYTE_TO_UNICODE[word_bytes], word_offsets, ord(" "))
        .tobytes()
        .decode("utf-16-le")
    )
    tokens = chain.from_iterable(map(tokenizer.model.tokenize, byte_level_text.split()))
    ids = np.fromiter(map(attrgetter("id"), tokens), np.uint32)

    # Tokens have one character per byte, so their lengths locate the word boundaries in the ids.
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    ids_by_word = list_array(
        np.searchsorted(sizes_to_offsets(token_lengths[ids]), word_offsets), ids
    )
    ids_by_occurrence = ids_by_word.take(encoded.indices)
    return list_array(
        ids_by_occurrence.offsets.take(words.offsets), ids_by_occurrence.values
    )
