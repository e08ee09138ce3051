"""Helpers for running NumPy code on text in Spark tasks, in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

# Number of partitions used for partial aggregation in ``sum_vectors``.
_PARTIAL_SUMS = 4


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split an array into slices of whole texts that exceed ``max_bytes`` by less than one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in slices. Its first argument must be text."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [
            func(*[col[span] for col in columns]) for span in slice_by_bytes(columns[0])
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_slices, return_type)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map ``func`` over batches sliced by ``text`` size. It returns columns of any row count."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in slice_by_bytes(batch["text"], max_bytes):
                yield pa.record_batch(list(func(batch[span])), schema=arrow_schema)

    return df.mapInArrow(map_partition, schema)


def vector_to_batch(vector: np.ndarray) -> pa.RecordBatch:
    """Serialize a vector as a single-row ``vector binary`` batch for ``sum_vectors``."""
    return pa.record_batch({"vector": [vector.astype(np.float32).tobytes()]})


def vector_of(cell: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(cell.as_buffer(), np.float32)


def sum_vectors(df: DataFrame, size: int) -> DataFrame:
    """Sum vectors serialized by ``vector_to_batch`` into a single row with the same schema."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = (vector_of(cell) for batch in batches for cell in batch["vector"])
        yield vector_to_batch(sum(vectors, np.zeros(size)))

    for n_partitions in (_PARTIAL_SUMS, 1):
        df = df.repartition(n_partitions).mapInArrow(sum_partition, "vector binary")
    return df


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices_and_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list sizes, return each flattened element's parent list index and position in it."""
    parent_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - sizes_to_offsets(sizes)[parent_indices],
    )


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array from the ``values`` between consecutive ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack non-null strings or binaries into offsets and bytes (inverse of ``binary_array``)."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
