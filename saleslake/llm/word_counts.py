"""Exact corpus word counts, and a size-limited subset that can be shipped to tasks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, octet_length

from saleslake.llm.batches import map_texts

_WORD_BYTES = 32


def count_words(
    df: DataFrame, count_fn: Callable[[pa.Array], list], max_bytes: int
) -> DataFrame:
    """Return each ``word`` and its total count ``n``. ``count_fn`` computes both for one batch."""
    batch_counts = map_texts(
        df.select("text"),
        lambda batch: count_fn(batch["text"]),
        "word string, n long",
        max_bytes,
    )
    return batch_counts.groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Filter materialized counts by the lowest threshold that leaves at most ``limit`` words.

    A long word counts as several, so the limit also bounds the size in bytes. Only the distinct
    frequencies are collected to the driver; N tokens have fewer than sqrt(2N) of them.
    """
    size = F.sum(ceil(octet_length("word") / _WORD_BYTES)).alias("size")
    histogram = counts.groupBy("n").agg(size).toArrow().sort_by([("n", "descending")])
    exceeds_limit = np.cumsum(histogram["size"].to_numpy()) > limit
    return counts.filter(
        col("n") > int(histogram["n"].to_numpy()[exceeds_limit].max(initial=0))
    )
