"""Near-duplicate document detection using SimHash fingerprints and pigeonhole blocking.

Based on Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (WWW 2007).
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from saleslake.llm.batches import (
    offsets_and_bytes,
    sizes_to_offsets,
    parent_indices_and_positions,
    make_text_udf,
)
from saleslake.llm.columns import ROW_KEY, keyed, restore_original_columns
from saleslake.llm.words import Words
from saleslake.operators.components import connected_components
from saleslake.operators.lookup import lookup
from saleslake.sources.scratch import Intermediates, materialize

BITS = 64
SHINGLE_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles after ASCII lowercasing.

    A bit is set if it is set in the XXH64 of more than half of the shingles, including duplicates.
    A text shorter than a shingle counts as one shingle. Null texts and texts without words yield 0.
    """
    return make_text_udf(partial(_fingerprints, shingle_words=shingle_words), "long")(
        text
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Transitively group documents with fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row, including duplicates, with ``doc_id``, ``fingerprint`` and
    ``component_id`` (the smallest id in the group, null only if all its ids are null). Texts
    without words have fingerprint 0 and are grouped normally. Other columns are ignored.
    """
    groups = _assign_duplicate_groups(keyed(docs), shingle_words, max_distance)
    return groups.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with ties broken by text hash.
    """
    keyed_docs = keyed(docs)
    groups = _assign_duplicate_groups(keyed_docs, shingle_words, max_distance)
    canonical_keys = groups.select(*[f"first.{name}" for name in ROW_KEY]).distinct()
    return restore_original_columns(
        keyed_docs.dropDuplicates(ROW_KEY).join(canonical_keys, ROW_KEY, "left_semi"),
        col("text"),
    )


def build_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    shared_blocks: int = 3,
    tile_size: int = 1024,
) -> DataFrame:
    """Build ``(node, neighbour)`` edges spanning each component of near-duplicate fingerprints.

    The bits are split into ``max_distance + shared_blocks`` blocks, so a near-duplicate pair
    matches on at least ``shared_blocks`` of them. Each combination of that many blocks is a join
    key. The default gives 20 keys of about 32 bits, which keeps buckets small for up to billions of
    fingerprints.

    Fingerprints are deduplicated first. Large buckets are split into tiles of about ``tile_size``.
    Each tile pair is verified within one task and emits no more edges than it has members.
    """
    masks = array(
        *[lit(mask).cast("long") for mask in _block_masks(max_distance, shared_blocks)]
    )
    distinct_fingerprints = fingerprints.select("fingerprint").distinct()
    bucket_entries = distinct_fingerprints.select(
        "fingerprint", explode(masks).alias("mask")
    ).select("fingerprint", expr("xxhash64(mask, fingerprint & mask)").alias("bucket"))
    candidate_buckets = bucket_entries.groupBy("bucket").count().filter("count > 1")
    candidate_buckets = candidate_buckets.select(
        "bucket", ceil(col("count") / tile_size).alias("n_tiles")
    )
    tiles = materialize(
        lookup(bucket_entries, candidate_buckets, {"bucket": "bucket"}, "inner")
        .groupBy("bucket", pmod(xxhash64("fingerprint"), col("n_tiles")).alias("tile"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    replicated_tiles = tiles.select(
        "bucket",
        explode(sequence(lit(0), "tile")).alias("tile"),
        col("members").alias("visitors"),
    )
    tile_pairs = tiles.join(replicated_tiles, ["bucket", "tile"]).select(
        "members", "visitors"
    )
    verify_pairs = partial(_verify_candidate_pairs, max_distance=max_distance)
    return tile_pairs.mapInArrow(verify_pairs, "node long, neighbour long")


def _assign_duplicate_groups(
    keyed_docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id and fingerprint, with its group's canonical key and id as ``first``."""
    with Intermediates(keyed_docs.sparkSession) as intermediates:
        fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
        fingerprints = materialize(
            keyed_docs.select(*ROW_KEY, "doc.doc_id", fingerprint_col)
        )
        components = connected_components(
            build_spanning_edges(fingerprints, max_distance)
        )
        with_components = lookup(
            fingerprints, components, {"node": "fingerprint"}
        ).withColumn("component", coalesce("component", "fingerprint"))
        min_row = F.min(struct(*ROW_KEY, "doc_id")).alias("first")
        canonical_rows = with_components.groupBy("component").agg(min_row)
        groups = lookup(with_components, canonical_rows, {"component": "component"})
        return intermediates.keep(groups.select("doc_id", "fingerprint", "first"))


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    word_offsets, word_bytes = offsets_and_bytes(
        pc.binary_join_element_wise(words.values, b"", b" ")
    )
    shingle_sizes = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(words.counts > 0, words.counts - shingle_sizes + 1, 0)
    doc_idx, positions = parent_indices_and_positions(n_shingles)
    first_word_idx = sizes_to_offsets(words.counts)[doc_idx] + positions
    ends = word_offsets[first_word_idx + shingle_sizes[doc_idx]] - 1
    spans = zip(memoryview(word_offsets[first_word_idx]), memoryview(ends), strict=True)
    data = word_bytes.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hash_fn(data[start:end], SHINGLE_SEED) for start, end in spans),
        "<u8",
        len(doc_idx),
    )

    # Building a histogram for each of the eight bytes is much cheaper than counting 64 bits.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    bit_counts = [
        np.bincount(doc_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _block_masks(max_distance: int, shared_blocks: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of ``shared_blocks`` blocks."""
    n_blocks = max_distance + shared_blocks
    blocks = [
        sum(1 << bit for bit in range(first_bit, BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    unsigned_masks = [
        sum(combination) for combination in combinations(blocks, shared_blocks)
    ]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for left_tile, right_tile in zip(
            batch["members"], batch["visitors"], strict=True
        ):
            edges += _build_star_edges(
                left_tile.values.to_numpy(), right_tile.values.to_numpy(), max_distance
            )
        yield pa.record_batch(list(np.hstack(edges)), ["node", "neighbour"])


def _build_star_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield edges to the smallest member of each near-duplicate component between two tiles."""
    distance = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
    adjacency = distance <= max_distance
    unvisited = (adjacency & (distance > 0)).any(axis=1)
    while unvisited.any():
        visited_left = np.zeros(len(left), bool)
        visited_right = np.zeros(len(right), bool)
        frontier_left = np.arange(len(left)) == unvisited.argmax()
        while frontier_left.any():
            visited_left |= frontier_left
            frontier_right = adjacency[frontier_left].any(axis=0) & ~visited_right
            visited_right |= frontier_right
            frontier_left = adjacency[:, frontier_right].any(axis=1) & ~visited_left
        unvisited &= ~visited_left
        members = np.union1d(left[visited_left], right[visited_right])
        yield np.stack([members[1:], np.full(len(members) - 1, members[0])])
