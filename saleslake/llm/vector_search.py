"""Exact top-k inner product search, pruned using segment means and standard deviations.

Over a segment of n components, the squared distance between two vectors is at least n times the sum
of the squared differences of their means and standard deviations. Summing over the segments gives
a lower bound on the distance, which tightens as the segments get shorter. Since
``2 q·x = |q|² + |x|² - |q - x|²``, it also gives an upper bound on the score. Based on Hwang, Han
and Ahn, "A fast nearest neighbor search algorithm by nonlinear embedding" (CVPR 2012).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from saleslake.llm.batches import parent_indices_and_positions

# Growth factor of the segment count per level. The finest level has two components per segment.
_REFINEMENT = 4

# Squared norms below this limit guarantee that every inner product fits in a 64-bit integer.
_MAX_SQUARED_NORM = 9e18

# Bounds are widened by this fraction of the squared norms, well above their rounding error.
_TOLERANCE = 1e-9


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Map each component to ``floor(scale * x)``, or null if that isn't a finite 64-bit integer."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    query_block: int = 4096,
    candidate_block: int = 16384,
) -> DataFrame:
    """Return the top ``k`` per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to
    the smaller id, and a query never matches its own id. A row is skipped if its id, vector or any
    component is null, or if its norm is so large that a score could overflow. Rows are
    deduplicated, queries with the same id share one ranking, and shorter vectors are zero-padded.

    Both sides are hash-partitioned into blocks of about the given sizes. A task searches one pair
    of blocks at a time, so neither side is broadcast or has to fit in memory.
    """
    queries, n_query_blocks = _assign_blocks(queries, "query_block", query_block)
    candidates, n_candidate_blocks = _assign_blocks(
        candidates, "candidate_block", candidate_block
    )

    def replicate_and_group(df: DataFrame, other_block_col: str, n_other_blocks: int):
        other_block_ids = explode(
            sequence(lit(0).cast("long"), lit(n_other_blocks - 1))
        )
        return df.withColumn(other_block_col, other_block_ids).groupBy(
            "query_block", "candidate_block"
        )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_blocks(query_table, candidate_table, k)

    matches = (
        replicate_and_group(queries, "candidate_block", n_candidate_blocks)
        .cogroup(replicate_and_group(candidates, "query_block", n_query_blocks))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _assign_blocks(
    df: DataFrame, block_col: str, block_size: int
) -> tuple[DataFrame, int]:
    n_blocks = max(1, math.ceil(df.count() / block_size))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = df.filter(col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
    typed_df = valid_df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    block_id = pmod(xxhash64("vec_id", "vector"), lit(n_blocks))
    return typed_df.distinct().withColumn(block_col, block_id), n_blocks


class SegmentIndex:
    """A block of vectors with their segment statistics, from coarse to fine."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        """``vectors`` must have one row per id and a power-of-two number of columns."""
        self.ids, self.vectors = ids, vectors
        self.squared_norms = np.square(vectors, dtype=float).sum(axis=1)
        self.levels: list[np.ndarray] = []
        segment_length, n_dims = 2, vectors.shape[1]
        while segment_length <= n_dims:
            segments = vectors.reshape(
                len(ids), n_dims // segment_length, segment_length
            )
            statistics = np.hstack([segments.mean(axis=2), segments.std(axis=2)])
            self.levels.insert(0, statistics * math.sqrt(segment_length))
            segment_length *= _REFINEMENT

    def survivors(self, queries: "SegmentIndex", query_idx: int, k: int) -> np.ndarray:
        """Return the indices of the rows that can't be pruned from a query's top ``k``.

        The scaled statistics preserve a vector's norm, so the norms cancel in the score bound,
        leaving the inner product of the statistics. At each level, the ``k`` rows with the highest
        upper bounds are scored exactly to raise the pruning threshold.
        """
        candidates = np.flatnonzero(self.ids != queries.ids[query_idx])
        slack = _TOLERANCE * (self.squared_norms + queries.squared_norms[query_idx])
        threshold = -math.inf
        for candidate_stats, query_stats in zip(
            self.levels, queries.levels, strict=True
        ):
            if len(candidates) <= k:
                break
            upper_bounds = (
                candidate_stats.take(candidates, axis=0) @ query_stats[query_idx]
                + slack[candidates]
            )
            top_k = candidates[np.argpartition(upper_bounds, -k)[-k:]]
            threshold = max(
                threshold, (self.vectors[top_k] @ queries.vectors[query_idx]).min()
            )
            candidates = candidates[upper_bounds >= threshold]
        return candidates


def _search_blocks(
    query_table: pa.Table, candidate_table: pa.Table, k: int
) -> pa.Table:
    columns = [
        table["vector"].combine_chunks() for table in (query_table, candidate_table)
    ]
    max_length = max(
        column.value_lengths().to_numpy().max(initial=1) for column in columns
    )
    n_dims = 1 << (int(max_length) - 1).bit_length()
    queries = SegmentIndex(
        query_table["vec_id"].to_numpy(), _to_matrix(columns[0], n_dims)
    )
    index = SegmentIndex(
        candidate_table["vec_id"].to_numpy(), _to_matrix(columns[1], n_dims)
    )

    matches = [np.empty((3, 0), np.int64)]
    for query_idx, query_id in enumerate(queries.ids):
        rows = index.survivors(queries, query_idx, k)
        ids = index.ids[rows]
        scores = index.vectors.take(rows, axis=0) @ queries.vectors[query_idx]
        top_k = np.lexsort((ids, -scores))[:k]
        matches.append(
            np.stack([np.full(len(top_k), query_id), ids[top_k], scores[top_k]])
        )
    return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ListArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[parent_indices_and_positions(vectors.value_lengths().to_numpy())] = (
        vectors.flatten().to_numpy()
    )
    return matrix
