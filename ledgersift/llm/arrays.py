"""Ragged array utilities using the Arrow list layout: flat values plus segment offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def split_segments(offsets: np.ndarray, max_length: int) -> np.ndarray:
    """Return offsets that split segments into chunks of at most ``max_length``.

    Empty segments are dropped.
    """
    n_chunks = -(-np.diff(offsets) // max_length)
    return np.append(
        np.repeat(offsets[:-1], n_chunks) + concat_ranges(0, n_chunks) * max_length,
        offsets[-1],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    is_nonempty = np.diff(offsets) > 0
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    return values ^ (values >> 31)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each segment into one Arrow binary value."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def unpack_segments(
    binary_array: pa.Array, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into flat values and offsets; the inverse of ``pack_segments``.

    String arrays are read as raw bytes. Nulls are treated as empty segments.
    """
    binary_array = binary_array.cast(pa.large_binary()).fill_null(b"")
    if not len(binary_array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
