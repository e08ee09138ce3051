"""Sample weights that make each cluster of near-duplicates count as one labelled example.

Based on Broder, "On the resemblance and containment of documents" (1997). A few edits per hundred
words are enough for ``simhash`` to miss a duplicate, even though nearly all the words still match.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from saleslake.llm.batches import (
    binary_array,
    offsets_and_bytes,
    sizes_to_offsets,
    parent_indices_and_positions,
    make_text_udf,
)
from saleslake.llm.words import ALNUM_SPLIT_TABLE, Words, hash_ngrams

# Minimum Jaccard similarity of word bigrams for two texts to count as near-duplicates.
_MIN_SIMILARITY = 0.5

# Two texts at that similarity match on at least one LSH band with over 99% probability.
_BANDS, _BAND_HASHES = 42, 3
_NUM_HASHES = _BANDS * _BAND_HASHES


def with_copy_weights(examples: DataFrame) -> DataFrame:
    """Add a ``copy_weight`` to a bounded, materialized sample with a ``text`` and a ``label``.

    All rows are kept, and the weights in each near-duplicate cluster sum to 1. Texts with labels on
    opposite sides of 0.5 are never clustered together, since their differences are useful training
    signal. Only a signature of about 500 bytes per text is collected to the driver.
    """
    is_positive = col("label") >= 0.5
    keyed = examples.withColumn("copy_key", xxhash64("text", is_positive))
    signature = make_text_udf(_minhash_signatures, "binary")("text").alias("signature")
    signatures = (
        keyed.select("copy_key", is_positive.alias("side"), signature)
        .toArrow()
        .sort_by("copy_key")
    )
    _, data = offsets_and_bytes(signatures["signature"].combine_chunks())
    cluster_ids = _cluster_signatures(
        data.view(np.uint32).reshape(-1, _NUM_HASHES), signatures["side"].to_numpy()
    )
    keys, first_idx = np.unique(signatures["copy_key"].to_numpy(), return_index=True)
    weights = pa.table(
        {
            "copy_key": keys,
            "copy_weight": 1 / np.bincount(cluster_ids)[cluster_ids[first_idx]],
        }
    )
    weights = broadcast(examples.sparkSession.createDataFrame(weights))
    return keyed.join(weights, "copy_key").drop("copy_key")


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    """Compute MinHash signatures over each text's first word and bigrams; zeros if no words."""
    words = Words.of(pc.utf8_lower(texts), ALNUM_SPLIT_TABLE)
    has_words = words.counts > 0
    starts = sizes_to_offsets(words.counts)[:-1][has_words]
    hashes = words.hashes()[0]
    shingles = hash_ngrams(np.insert(hashes, 0, 0), 2)
    shingles[starts] = hashes[starts]
    shingles = _disambiguate_repeated_hashes(shingles, words.counts)
    signatures = np.zeros((len(texts), _NUM_HASHES), np.uint32)
    multipliers = np.random.PCG64(0).random_raw(_NUM_HASHES) | np.uint64(1)
    for i, multiplier in enumerate(multipliers):
        signatures[has_words, i] = np.minimum.reduceat(shingles * multiplier, starts)
    return binary_array(np.arange(len(texts) + 1) * _NUM_HASHES, signatures.ravel())


def _disambiguate_repeated_hashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Make repeated hashes distinct per text, so a few edits can't outweigh repeated content."""
    row_indices = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    distinct, frequencies = np.unique(
        row_indices << 32 | hashes >> 32, return_counts=True
    )
    hash_idx, occurrence = parent_indices_and_positions(frequencies)
    indexed_hashes = np.column_stack(
        [distinct[hash_idx] & 0xFFFFFFFF, occurrence.astype(np.uint64)]
    )
    return hash_ngrams(indexed_hashes.ravel(), 2)[::2]


def _cluster_signatures(signatures: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Return each row's cluster id, which is the index of the cluster's first row.

    Within an LSH bucket, each row is compared only with the next, so large buckets take linear time.
    """
    cluster_ids = np.arange(len(signatures))
    for band in np.hsplit(signatures, _BANDS):
        buckets = np.column_stack([band, is_positive.astype(bool)])
        order = np.lexsort(buckets.T)
        edges = np.stack([order[:-1], order[1:]])
        edges = edges[:, np.equal(*buckets[edges]).all(axis=1)]
        edges = edges[:, np.equal(*signatures[edges]).mean(axis=1) >= _MIN_SIMILARITY]
        while np.not_equal(*(roots := cluster_ids[edges])).any():
            np.minimum.at(cluster_ids, roots.max(axis=0), roots.min(axis=0))
            while (cluster_ids[cluster_ids] != cluster_ids).any():
                cluster_ids = cluster_ids[cluster_ids]
    return cluster_ids
