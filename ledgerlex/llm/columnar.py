"""Convert between Arrow columns and flat NumPy arrays with offsets, and slice batches by size."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19

Batch = TypeVar("Batch")

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent row for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start .. start + length - 1`` of every range."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the elements and offsets of a list column, treating nulls as empty."""
    return column.flatten(), lengths_to_offsets(get_row_sizes(column))


def binary_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. Offsets are in bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(elements: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat ``elements`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)


def get_row_sizes(column: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list."""
    is_list = pa.types.is_list(column.type) or pa.types.is_large_list(column.type)
    sizes = pc.list_value_length(column) if is_list else pc.binary_length(column)
    return sizes.fill_null(0).to_numpy()


def slice_by_size(sizes: np.ndarray, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with a total size up to ``max_size``; an oversized row gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size from 64 MiB to 4 MiB unless the session already sets it."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def release_memory_after(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield a task's batches, then release the worker's unused memory to the OS.

    Spark keeps idle Python workers alive, and each would otherwise retain its peak allocation.
    """
    yield from batches
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch with ``slice_by_size``, using the row sizes of ``column``."""
    for batch in release_memory_after(batches):
        for row_slice in slice_by_size(get_row_sizes(batch[column]), max_size):
            yield batch[row_slice]


def map_slices(
    column: Column,
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    max_size: int = SLICE_BYTES,
) -> Column:
    """Apply a mapper, created once per task, to each slice of a string or list column."""

    @F.arrow_udf(return_type)
    def map_slices_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for values in release_memory_after(batches):
            for row_slice in slice_by_size(get_row_sizes(values), max_size):
                yield mapper(values[row_slice])

    return map_slices_udf(column)
