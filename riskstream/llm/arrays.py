"""Arrow and NumPy array helpers for code that runs on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_value_lengths(values: pa.Array) -> np.ndarray:
    """Return the element count of each list or the byte length of each string; 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets of its values."""
    values = values.fill_null(b"").cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_chunk_slices(values: pa.Array, chunk_size: int) -> Iterator[slice]:
    """Yield slices of about ``chunk_size`` elements or bytes, split at value boundaries.

    Processing a batch in chunks bounds the size of a task's temporary arrays.
    """
    chunk_ids = lengths_to_offsets(get_value_lengths(values))[:-1] // chunk_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def encode_varints(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode non-negative integers as LEB128 varints, one binary value per entry of ``lengths``."""
    starts = lengths_to_offsets(
        1 + sum((values >> shift > 0).view(np.int8) for shift in (7, 14, 21, 28))
    )
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(positions):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        positions, values = (
            positions.compress(has_more) + 1,
            values.compress(has_more) >> 7,
        )
    buffers = [
        None,
        pa.py_buffer(starts[lengths_to_offsets(lengths)].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def decode_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints into a flat integer array and the offset of each binary value in it."""
    data, byte_offsets = flatten_binary(packed)
    starts = np.append(0, np.flatnonzero(data < 128) + 1)
    values = (data[starts[:-1]] & 127).astype(np.int32)
    pending = np.flatnonzero(np.diff(starts) > 1)
    byte_index = 1
    while len(pending):
        next_bytes = data[starts[pending] + byte_index].astype(np.int32)
        values[pending] |= (next_bytes & 127) << 7 * byte_index
        pending = pending.compress(next_bytes > 127)
        byte_index = byte_index + 1
    return values, np.searchsorted(starts, byte_offsets)
