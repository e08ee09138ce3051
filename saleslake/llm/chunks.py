"""Split text at boundaries byte-level BPE never merges across, to process distinct chunks once."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from saleslake.llm.batches import (
    binary_array,
    list_array,
    offsets_and_bytes,
    slice_by_bytes,
)

# Pre-tokenization pattern for byte-level BPE vocabularies. A token never spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Chunks are deduplicated within blocks of this size: large, but a small fraction of task memory.
BLOCK_BYTES = 20 << 20


@dataclass(frozen=True)
class Chunks:
    """A dictionary-encoded block of texts: the distinct chunks and each text's indices into them.

    A chunk starts at every space adjacent to a printable ASCII character. A ``SPLIT_PATTERN`` match
    always starts there too, and matches on either side are independent, so splitting the chunks
    yields the same words as splitting the full texts.
    """

    distinct: pa.StringArray
    codes: list[pa.ListArray]

    @classmethod
    def of(cls, texts: pa.Array) -> "Chunks":
        batches = [_pretokenize(texts[span]) for span in slice_by_bytes(texts)]
        encoded = pa.chunked_array(
            [batch.values for batch in batches]
        ).dictionary_encode()
        encoded = encoded.combine_chunks()
        codes = []
        start = 0
        for batch in batches:
            codes.append(
                list_array(
                    batch.offsets, encoded.indices.slice(start, len(batch.values))
                )
            )
            start += len(batch.values)
        return cls(encoded.dictionary.view(pa.string()), codes)

    def words(self) -> pa.ListArray:
        """Return each distinct chunk's ``SPLIT_PATTERN`` matches as bytes. Most have only one."""
        is_word = pc.match_substring_regex(self.distinct, r"^ ?\pL+$")
        return split_selected(
            self.distinct, pc.invert(is_word), regex.compile(SPLIT_PATTERN).findall
        )

    def counts(self) -> np.ndarray:
        """Count the occurrences of each distinct chunk."""
        return sum(
            np.bincount(codes.values, minlength=len(self.distinct))
            for codes in self.codes
        )

    def expand(self, values_by_chunk: pa.ListArray) -> list[pa.ListArray]:
        """Concatenate per-chunk lists into per-text lists, returning one array per text slice."""
        expanded = []
        for codes in self.codes:
            lists = values_by_chunk.take(codes.values)
            expanded.append(list_array(lists.offsets.take(codes.offsets), lists.values))
        return expanded


def split_selected(
    values: pa.Array, mask: pa.BooleanArray, split_func: Callable
) -> pa.ListArray:
    """Split values into byte string lists where ``mask`` is true; others become singleton lists."""
    unsplit = values.filter(pc.invert(mask)).view(pa.binary())
    parts = map(split_func, values.filter(mask).to_numpy(zero_copy_only=False))
    lists = [
        list_array(np.arange(len(unsplit) + 1), unsplit),
        pa.array(parts, pa.list_(pa.binary())),
    ]
    return pa.concat_arrays(lists).take(np.argsort(pc.sort_indices(mask).to_numpy()))


def _pretokenize(texts: pa.Array) -> pa.ListArray:
    text_offsets, data = offsets_and_bytes(texts)
    is_printable = (data > ord(" ")) & (data <= ord("~"))
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    after_printable = np.roll(is_printable, 1) & ~is_text_boundary[:-1]
    before_printable = np.roll(is_printable, -1) & ~is_text_boundary[1:]
    is_split_point = np.append(
        (data == ord(" ")) & (after_printable | before_printable), False
    )
    bounds = np.flatnonzero(is_split_point | is_text_boundary)
    return list_array(np.searchsorted(bounds, text_offsets), binary_array(bounds, data))
