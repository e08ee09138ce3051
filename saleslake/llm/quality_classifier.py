"""Document quality classification using logistic regression on hashed word n-grams."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from saleslake.llm.batches import parent_indices_and_positions
from saleslake.llm.linear import (
    FtrlConfig,
    LinearClassifier,
    SparseRows,
    fit_classifier,
    labelled_texts,
)
from saleslake.llm.words import ALNUM_PUNCT_SPLIT_TABLE, Words, hash_ngrams
from saleslake.sources.scratch import Intermediates, materialize


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_order: int = 2,
    training: FtrlConfig = FtrlConfig(),
) -> LinearClassifier:
    """Train a quality classifier on the documents of at most ``max_examples`` ids in ``labels``.

    ``labels`` has ``doc_id`` and ``label`` (1 for high quality, 0 for low). Null ids and labels are
    ignored, and conflicting labels are averaged. Null text is treated as empty, duplicate texts
    count once, and other columns are ignored. With no training examples, every text scores 0.5.
    """
    with Intermediates(docs.sparkSession):
        examples = materialize(labelled_texts(docs, labels, max_examples))
        return fit_classifier(
            examples, partial(ngram_features, max_order=max_order), training
        )


def ngram_features(texts: pa.Array, max_order: int) -> SparseRows:
    """Extract case-sensitive n-grams up to ``max_order``, treating each punctuation run as a word.

    Also adds one named feature: the fraction of words that repeat the previous word. Bigram
    features cannot capture this for words not seen in training.
    """
    words = Words.of(texts, ALNUM_PUNCT_SPLIT_TABLE)
    [hashes], (doc_idx, positions) = words.hashes(), parent_indices_and_positions(
        words.counts
    )
    ngram_doc_indices, ngrams = [], []
    for order in range(1, max_order + 1):
        within_doc = positions[order - 1 :] >= order - 1
        ngram_doc_indices.append(doc_idx[order - 1 :][within_doc])
        ngrams.append(hash_ngrams(hashes, order)[within_doc])
    repeat_counts = np.bincount(
        doc_idx[(positions > 0) & (hashes == np.roll(hashes, 1))], minlength=len(texts)
    )
    repeat_fraction = repeat_counts / np.maximum(words.counts, 1)
    return SparseRows.of(
        np.concatenate(ngram_doc_indices), np.concatenate(ngrams), repeat_fraction
    )
