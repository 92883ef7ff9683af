"""Helpers for slicing Arrow batches by size and converting between Arrow and NumPy arrays."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

Batches = Iterator[pa.RecordBatch]
Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def iter_slices(rows: Rows, max_bytes: int) -> Iterator[Rows]:
    """Yield consecutive slices of at most ``max_bytes``; an oversized row gets its own slice."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        num_slices = min(len(rows), rows.nbytes * 9 // (max_bytes * 8) + 1)
        slice_size = -(-len(rows) // num_slices)
        for start in range(0, len(rows), slice_size):
            yield from iter_slices(rows.slice(start, slice_size), max_bytes)
    elif len(rows):
        yield rows


def map_slices(
    value: Column,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = 2**20,
) -> Column:
    """Apply ``function`` to a column as an Arrow UDF, one size-limited slice at a time."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_slices(batch, max_bytes))
            # Python workers are reused and would otherwise retain peak memory from earlier steps.
            pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so Catalyst won't inline the UDF into later filters and run it twice.
    return arrow_udf(process_batches, return_type).asNondeterministic()(value)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths."""
    return np.cumsum(lengths) - lengths


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def places(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the lengths of consecutive segments."""
    return np.arange(lengths.sum()) - np.repeat(lengths_to_offsets(lengths), lengths)


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False), lengths


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and list lengths; the inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Like ``to_list_array``, but pack each list as bytes to avoid Spark's per-element overhead."""
    offsets = pa.array(np.append(0, np.cumsum(lengths)) * values[:1].nbytes, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_binary_array(blobs: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack the output of ``to_binary_array`` into a flat array, treating nulls as empty."""
    return np.frombuffer(
        b"".join(filter(None, blobs.to_numpy(zero_copy_only=False))), dtype
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null strings and the byte length of each."""
    binary = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        binary.buffers()[1], np.int64, len(binary) + 1, binary.offset * 8
    )
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], np.diff(offsets)


def split_words_with_eos(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters, split on ASCII whitespace and append an empty string as EOS."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
