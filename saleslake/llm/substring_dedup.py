"""Exact substring deduplication using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences produce every residue.
For any two word positions, there is a common shift smaller than the period that moves both to
cover positions. Only the short n-grams at cover positions (the anchors) are hashed, yet any two
identical windows contain an identical anchor at the same offset. Each duplicate anchor is then
expanded to the windows that contain it, and only those candidate windows are compared.

Anchors and windows are counted rather than self-joined, so even a passage shared by a third of
all documents shuffles only one row per task.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array

from saleslake.llm.batches import (
    list_array,
    map_texts,
    sizes_to_offsets,
    parent_indices_and_positions,
    make_text_udf,
)
from saleslake.llm.columns import ROW_KEY, keyed, restore_original_columns
from saleslake.llm.words import Words, hash_ngrams
from saleslake.sources.scratch import Intermediates, materialize, cleanup_shuffle_files

# Minimal difference covers (perfect difference sets), keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_POSITION_SCHEMA = "row_id long, text_hash long, place int"
_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: int, end: int>>"


def deduplicate_substrings(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words`` before removal,
    ``n_removed``, and the removed ``spans`` as half-open ranges of word indices.

    All occurrences are removed, including repeats within a document, and duplicates are detected
    on the original input. Whitespace outside the spans is preserved. Null text is treated as empty,
    and a null id like any other id. Duplicate rows count as repeats of each other. Other columns
    are ignored. Windows are compared by 128-bit hashes.
    """
    return _with_removed_spans(docs, window).select("doc.doc_id", "cut.*")


def remove_duplicate_substrings(docs: DataFrame, window: int = 35) -> DataFrame:
    """Return all rows and columns of ``docs``, with the text from ``deduplicate_substrings``.

    Null text stays null.
    """
    return restore_original_columns(_with_removed_spans(docs, window), col("cut.text"))


def _with_removed_spans(docs: DataFrame, window: int) -> DataFrame:
    spark = docs.sparkSession
    keyed_docs = keyed(docs)
    search = _AnchorSearch.for_window(window)
    texts = keyed_docs.drop("doc")
    with Intermediates(spark) as intermediates:
        anchors = map_texts(texts, search.anchors, f"{_POSITION_SCHEMA}, hash long")
        unique_positions = materialize(
            _unique_ngram_positions(anchors, ["hash"], "lone_anchors")
        )
        cleanup_shuffle_files(spark)

        with_anchors = texts.join(unique_positions, ROW_KEY, "left")
        windows = map_texts(
            with_anchors, search.windows, f"{_POSITION_SCHEMA}, high long, low long"
        )
        unique_windows = _unique_ngram_positions(
            windows, ["high", "low"], "lone_windows"
        )
        unique_positions = intermediates.keep(
            unique_positions.join(unique_windows, ROW_KEY, "full")
        )
        cleanup_shuffle_files(spark)

    result = make_text_udf(search.cut, _DEDUP_RESULT_SCHEMA)(
        "text", "lone_anchors", "lone_windows"
    )
    return keyed_docs.join(unique_positions, ROW_KEY, "left").select(
        "doc", result.alias("cut")
    )


def _unique_ngram_positions(
    ngrams: DataFrame, hash_cols: list[str], output_col: str
) -> DataFrame:
    """Collect each document's positions of globally unique n-grams. All others are duplicates.

    The aggregation retains a unique n-gram's position, which avoids joining the counts back.
    """
    position_aggs = [F.min(column).alias(column) for column in (*ROW_KEY, "place")]
    unique = (
        ngrams.groupBy(*hash_cols)
        .agg(count("*").alias("times"), *position_aggs)
        .filter("times = 1")
    )
    return unique.groupBy(*ROW_KEY).agg(
        sort_array(collect_list("place")).alias(output_col)
    )


class _WordPositions:
    """The words in a batch of texts, indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array):
        self.words = Words.of(texts)
        self.offsets = sizes_to_offsets(self.words.counts)
        self.owner, self.place = parent_indices_and_positions(self.words.counts)
        self.words_left = self.words.counts[self.owner] - self.place

    def listed(self, word_indices: pa.ListArray) -> np.ndarray:
        """Convert per-text lists of word indices to a boolean mask over the batch."""
        sizes = word_indices.value_lengths().fill_null(0).to_numpy()
        mask = np.zeros(len(self.owner), bool)
        mask[
            np.repeat(self.offsets[:-1], sizes) + word_indices.flatten().to_numpy()
        ] = True
        return mask

    def hashed_runs(
        self, batch: pa.RecordBatch, start_mask: np.ndarray, length: int, lanes: int
    ) -> list:
        """Return row key, position and hash columns for the n-grams starting at ``start_mask``."""
        starts = np.flatnonzero(start_mask)
        hashes = [
            hash_ngrams(lane, length)[starts] for lane in self.words.hashes(lanes)
        ]
        keys = [batch[name].take(self.owner[starts]) for name in ROW_KEY]
        return [*keys, self.place[starts], *[lane.view(np.int64) for lane in hashes]]


@dataclass(frozen=True)
class _AnchorSearch:
    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> "_AnchorSearch":
        """Choose the sparsest cover whose anchors span at least a third of a window.

        Anchors of that length rarely match by chance.
        """
        if window < 1:
            raise ValueError("A window has at least one word")
        return cls(
            window,
            max(
                period
                for period in DIFFERENCE_COVERS
                if period <= max(1, window * 2 // 3)
            ),
        )

    @property
    def anchor_length(self) -> int:
        return self.window - self.period + 1

    def anchors(self, batch: pa.RecordBatch) -> list:
        positions = _WordPositions(batch["text"])
        return positions.hashed_runs(
            batch, self._anchor_starts(positions), self.anchor_length, lanes=1
        )

    def windows(self, batch: pa.RecordBatch) -> list:
        positions = _WordPositions(batch["text"])
        start_mask = self._extensions(positions, batch["lone_anchors"])
        return positions.hashed_runs(batch, start_mask, self.window, lanes=2)

    def cut(
        self, texts: pa.Array, unique_anchors: pa.Array, unique_windows: pa.Array
    ) -> pa.Array:
        positions = _WordPositions(texts)
        is_duplicate = self._extensions(positions, unique_anchors) & ~positions.listed(
            unique_windows
        )
        removed = _dilate_mask(is_duplicate, self.window)
        first_words = np.flatnonzero(
            removed & ((positions.place == 0) | ~np.roll(removed, 1))
        )
        last_words = np.flatnonzero(
            removed & ((positions.words_left == 1) | ~np.roll(removed, -1))
        )
        spans = pa.StructArray.from_arrays(
            [
                positions.place[first_words].astype(np.int32),
                positions.place[last_words].astype(np.int32) + 1,
            ],
            ["start", "end"],
        )
        columns = {
            "text": _remove_spans(texts, positions, first_words, last_words),
            "n_words": positions.words.counts,
            "n_removed": np.bincount(positions.owner[removed], minlength=len(texts)),
            "spans": list_array(np.searchsorted(first_words, positions.offsets), spans),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _anchor_starts(self, positions: _WordPositions) -> np.ndarray:
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])[
            positions.place % self.period
        ]
        has_full_window = positions.place + positions.words_left >= self.window
        return in_cover & has_full_window & (positions.words_left >= self.anchor_length)

    def _extensions(
        self, positions: _WordPositions, unique_anchors: pa.Array
    ) -> np.ndarray:
        """Return a mask of the start positions of windows that contain a duplicate anchor."""
        is_duplicate = self._anchor_starts(positions) & ~positions.listed(
            unique_anchors
        )
        return _dilate_mask(is_duplicate[::-1], self.period)[::-1] & (
            positions.words_left >= self.window
        )


def _dilate_mask(mask: np.ndarray, length: int) -> np.ndarray:
    """Extend each true value forward to cover ``length`` positions, including its own."""
    prefix_sums = np.cumsum(
        np.concatenate([np.zeros(length, bool), mask]), dtype=np.int32
    )
    return prefix_sums[length:] > prefix_sums[:-length]


def _remove_spans(
    texts: pa.Array,
    positions: _WordPositions,
    first_words: np.ndarray,
    last_words: np.ndarray,
) -> pa.Array:
    """Delete each span of words along with its trailing whitespace."""
    buffers = [bytearray(text) for text in texts.cast(pa.binary()).to_pylist()]
    for first, last in zip(first_words[::-1], last_words[::-1], strict=True):
        end = (
            positions.words.starts[last + 1] if positions.words_left[last] > 1 else None
        )
        del buffers[positions.owner[first]][positions.words.starts[first] : end]
    return pa.array(buffers, pa.binary()).view(pa.string())
