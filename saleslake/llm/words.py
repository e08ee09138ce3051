"""Vectorized tokenization, and hashing of words and n-grams."""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from saleslake.llm.batches import binary_array, offsets_and_bytes, sizes_to_offsets

_SPACE = b" \t\n\v\f\r"

# Lookup tables that map each byte to a class. A word is a run of bytes of the same nonzero class.
WHITESPACE_SPLIT_TABLE = bytes(byte not in _SPACE for byte in range(256))
ALNUM_SPLIT_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
ALNUM_PUNCT_SPLIT_TABLE = bytes(
    map(sum, zip(WHITESPACE_SPLIT_TABLE, ALNUM_SPLIT_TABLE, strict=True))
)

# Odd multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, flattened in order."""

    values: pa.BinaryArray
    counts: np.ndarray  # Number of words per text
    starts: np.ndarray  # Byte offset of each word within its text

    @classmethod
    def of(
        cls, texts: pa.Array, split_table: bytes = WHITESPACE_SPLIT_TABLE
    ) -> "Words":
        """Tokenize texts using a byte class lookup table. Null text yields no words."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        text_offsets, data = offsets_and_bytes(terminated)
        byte_classes = np.frombuffer(data.tobytes().translate(split_table), np.uint8)
        boundaries = np.flatnonzero(np.diff(byte_classes, prepend=np.uint8(0)) != 0)
        start_idx = np.flatnonzero(byte_classes[boundaries])
        starts = boundaries[start_idx]
        ends = boundaries[start_idx + 1]
        counts = np.diff(np.searchsorted(starts, text_offsets))
        values = binary_array(sizes_to_offsets(ends - starts), data[byte_classes != 0])
        return cls(values, counts, starts - np.repeat(text_offsets[:-1], counts))

    def hashes(self, lanes: int = 1) -> np.ndarray:
        """Return independent 64-bit hashes of every word, one row per lane."""
        encoded = self.values.dictionary_encode()
        codes = encoded.indices.to_numpy()
        return np.stack(
            [hash_values(encoded.dictionary, seed)[codes] for seed in range(lanes)]
        )


def hash_values(values: pa.BinaryArray, seed: int = 0) -> np.ndarray:
    digests = map(
        xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False), repeat(seed)
    )
    return np.fromiter(digests, np.uint64, len(values))


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of ``length`` word hashes, using doubling to take O(log length) steps."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = hashes[:-step] * _HASH_MULTIPLIERS[0] + hashes[step:]
        hashes ^= hashes >> np.uint64(31)
        hashes *= _HASH_MULTIPLIERS[1]
        current_length += step
    return hashes
