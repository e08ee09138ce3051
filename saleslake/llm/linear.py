"""Logistic regression on hashed text features, trained with follow-the-regularised-leader (FTRL).

Uses the FTRL-Proximal update from McMahan et al., "Ad click prediction" (KDD 2013). Examples are
partitioned into shards that train in parallel, and the shard states are averaged after every pass.
The optimizer state stays in a table, and only the few nonzero weights are collected to the driver.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, expr, lit, pmod, xxhash64

from saleslake.llm.batches import (
    sizes_to_offsets,
    slice_by_bytes,
    sum_vectors,
    make_text_udf,
    vector_of,
    vector_to_batch,
)
from saleslake.llm.columns import text_or_empty
from saleslake.sources.scratch import Intermediates, materialize, cleanup_shuffle_files

FEATURE_BITS = 20
N_FEATURES = 1 << FEATURE_BITS

# Feature 0 is the intercept. The next indices are reserved for named features; hashes use the rest.
_FIRST_HASHED = 256


@dataclass(frozen=True)
class SparseRows:
    """Feature vectors in CSR format. Row n spans ``offsets[n]`` to ``offsets[n + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, row_indices: np.ndarray, hashes: np.ndarray, named_features: np.ndarray
    ) -> "SparseRows":
        """Build vectors from an intercept, the ``named_features`` and each row's hashed terms.

        A term's value is the square root of its relative frequency in the row. This gives each
        row's term vector unit L2 norm, so long and short texts carry equal weight.
        """
        n_rows = len(named_features)
        buckets = np.maximum(
            hashes >> np.uint64(64 - FEATURE_BITS), _FIRST_HASHED
        ).view(np.int64)
        entries, term_counts = np.unique(
            row_indices << FEATURE_BITS | buckets, return_counts=True
        )
        rows = entries >> FEATURE_BITS
        values = np.sqrt(term_counts / np.bincount(row_indices, minlength=n_rows)[rows])

        dense = np.column_stack([np.ones(n_rows), named_features])
        sizes = np.bincount(rows, minlength=n_rows)
        starts = np.repeat(sizes_to_offsets(sizes)[:-1], dense.shape[1])
        return cls(
            sizes_to_offsets(sizes + dense.shape[1]),
            np.insert(
                entries & N_FEATURES - 1,
                starts,
                np.tile(np.arange(dense.shape[1]), n_rows),
            ),
            np.insert(values, starts, dense.ravel()),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.features] * self.values, self.offsets[:-1])


Featurizer = Callable[[pa.Array], SparseRows]


@dataclass(frozen=True)
class LinearClassifier:
    """A sparse model of feature indices and nonzero weights. An empty model always scores 0.5."""

    featurize: Featurizer
    features: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 using only the full text. Null is treated as empty."""
        return make_text_udf(self._probabilities, "double")(text)

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        dense_weights = np.bincount(self.features, self.weights, N_FEATURES)
        return pa.array(
            0.5 + 0.5 * np.tanh(self.featurize(texts).dot(dense_weights) / 2)
        )


@dataclass(frozen=True)
class FtrlConfig:
    """Training hyperparameters. The first four follow the paper's notation."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    passes: int = 4
    examples_per_shard: int = 5000

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far; 0 where ``|z| <= l1``."""
        thresholded = z.clip(-self.l1, self.l1) - z
        return thresholded / ((self.beta + sqrt_n) / self.alpha + self.l2)

    def update(self, state: np.ndarray, rows: SparseRows, labels: np.ndarray) -> None:
        """Update ``state`` in place, one row at a time.

        The state holds the paper's per-feature accumulators: ``z`` (adjusted gradient sum) and
        ``n`` (sum of squared gradients).
        """
        z, n = state
        for (start, end), label in zip(pairwise(rows.offsets), labels, strict=True):
            features = rows.features[start:end]
            values = rows.values[start:end]
            row_z, row_n = z[features], n[features]
            prev_sqrt_n = np.sqrt(row_n)
            weights = self.weights(row_z, prev_sqrt_n)
            gradient = (0.5 + 0.5 * math.tanh(weights @ values / 2) - label) * values
            n[features] = row_n = row_n + gradient * gradient
            sigma = (np.sqrt(row_n) - prev_sqrt_n) / self.alpha
            z[features] = row_z + gradient - sigma * weights


def fit_classifier(
    examples: DataFrame, featurize: Featurizer, config: FtrlConfig
) -> LinearClassifier:
    """Train a classifier on materialized rows with a ``text`` and a ``label`` in [0, 1].

    Sharding and ordering depend only on row contents, so task retries are deterministic.
    """
    spark = examples.sparkSession
    n_shards = max(1, math.ceil(examples.count() / config.examples_per_shard))

    def average_state(state_sum: pa.Table | pa.RecordBatch) -> np.ndarray:
        state = sum(
            map(vector_of, state_sum["vector"]), np.zeros(2 * N_FEATURES, np.float32)
        )
        return state.reshape(2, -1) / n_shards

    def train_shard(shard: pa.Table, state_sum: pa.Table) -> pa.Table:
        state = average_state(state_sum)
        for batch in shard.sort_by("draw").to_batches():
            for chunk in slice_by_bytes(batch["text"]):
                labels = batch["label"][chunk].to_numpy()
                config.update(state, featurize(batch["text"][chunk]), labels)
        return pa.table(vector_to_batch(state))

    def extract_weights(
        state_sums: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for z, n in map(average_state, state_sums):
            weights = config.weights(z, np.sqrt(n))
            features = np.flatnonzero(weights)
            yield pa.record_batch({"feature": features, "weight": weights[features]})

    with Intermediates(spark):
        state_sum = spark.range(0).select(
            col("id").cast("string").cast("binary").alias("vector")
        )
        for epoch in range(config.passes):
            row_hash = xxhash64(lit(epoch), *examples.columns).alias("draw")
            shard = pmod(row_hash, lit(n_shards)).cast("int").alias("shard")
            sharded = examples.select(
                shard, row_hash, "text", col("label").cast("double")
            )
            initial_states = state_sum.withColumn(
                "shard", expr(f"explode(sequence(0, {n_shards - 1}))")
            )
            cogrouped = sharded.groupBy("shard").cogroup(
                initial_states.groupBy("shard")
            )
            updated_states = cogrouped.applyInArrow(train_shard, "vector binary")
            state_sum = materialize(sum_vectors(updated_states, 2 * N_FEATURES))
            cleanup_shuffle_files(spark)
        sparse_weights = state_sum.mapInArrow(
            extract_weights, "feature long, weight float"
        ).toArrow()
    return LinearClassifier(
        featurize, *[column.to_numpy() for column in sparse_weights.columns]
    )


def sample_labels(labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` ids by hash and return each with its mean ``label``.

    Rows with a null id or label are ignored.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL")
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    return mean_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)


def labelled_texts(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return the distinct texts selected by ``sample_labels``, each with its mean ``label``.

    The sample is bounded and safe to broadcast, which avoids shuffling the corpus. Texts are
    deduplicated so that a heavily repeated text can't dominate training.
    """
    sample = broadcast(sample_labels(labels, max_examples))
    labelled_docs = docs.select("doc_id", text_or_empty()).join(sample, "doc_id")
    return labelled_docs.groupBy("text").agg(avg("label").alias("label"))
