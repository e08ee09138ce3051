"""Helpers for processing a stream in micro-batches with ``foreachBatch``.

The streams keep their state in their output tables instead of Spark's state store. Duplicates and
updates can arrive months late, so no watermark could ever evict that state, and the state store
would shuffle every record of a hot key to one task. The tables are bucketed by document, and each
micro-batch reads and rewrites only the buckets it affects.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its batch ID.

    The last batch may be replayed after a restart, so ``process_batch`` must be idempotent.
    ``every`` is the trigger interval, such as "1 minute". If it is None, the query processes all
    available data and then stops.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start()


@contextmanager
def shared(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block. Lineage is kept, so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
