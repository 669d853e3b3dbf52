"""NumPy and Arrow helpers for code that runs on executors.

Ragged data is stored as flat ``values`` plus ``offsets``: segment ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows are processed in chunks of about this many bytes or values, so temporary arrays fit in the
# CPU cache. Work done once per distinct word is better amortized over a larger chunk.
CHUNK_SIZE = 2**18
LARGE_CHUNK_SIZE = 2**20

# Odd 64-bit constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_segments(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each segment with ``ufunc`` (sum by default). Empty segments yield 0."""
    result = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    result[non_empty] = ufunc.reduceat(values, offsets[non_empty], dtype=result.dtype)
    return result


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def stable_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return the stable lexicographic sort order of non-negative 32-bit integer columns.

    The first column is the primary sort key. Columns are bit-packed with the row index into 64-bit
    keys, since sorting those is several times faster than ``argsort``.
    """
    row_indices = np.arange(len(columns[0]))
    row_bits = len(row_indices).bit_length()
    pending = [(column, int(column.max(initial=0)).bit_length()) for column in columns]
    order = None
    while pending:
        keys = np.zeros_like(row_indices)
        used_bits = row_bits
        while pending and (used_bits == row_bits or used_bits + pending[-1][1] < 64):
            column, bits = pending.pop()
            keys |= column.astype(np.int64) << used_bits
            used_bits += bits
        keys = (keys if order is None else keys[order]) | row_indices
        keys.sort()
        keys &= (1 << row_bits) - 1
        order = keys if order is None else order[keys]
    return order


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian 64-bit word starting at each byte, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_segments(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte segment. Segments must be non-empty."""
    lengths = np.diff(offsets)
    block_counts = (lengths + 7) >> 3
    block_offsets = concat_ranges(0, block_counts) << 3
    remaining = (np.repeat(lengths, block_counts) - block_offsets).astype(np.uint64)
    values = sliding_uint64(data)[np.repeat(offsets[:-1], block_counts) + block_offsets]
    values <<= 64 - (np.minimum(remaining, 8) << 3)
    return np.add.reduceat(
        mix64(values + remaining * GOLDEN_RATIO_64),
        lengths_to_offsets(block_counts)[:-1],
    )


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, treating nulls as empty."""
    strings = strings.cast(pa.binary()).fill_null(b"")
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list array.

    Null lists are treated as empty, and null elements become NaN.
    """
    return rows.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        row_lengths(rows)
    )


def row_lengths(rows: pa.Array) -> np.ndarray:
    """Return the element count of each list or the byte length of each string, with 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(rows.type) else pc.binary_length
    )
    return length_fn(rows).fill_null(0).to_numpy()


def chunk_slices(rows: pa.Array, size: int = CHUNK_SIZE) -> list[slice]:
    """Return row slices of at most ``size`` bytes or values, not counting each one's first row."""
    offsets = run_offsets(lengths_to_offsets(row_lengths(rows))[1:] // size)
    return [slice(start, stop) for start, stop in pairwise(offsets.tolist())]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks using the :func:`chunk_slices` of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch[column], size)
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def factorize(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning the integer codes and the distinct values."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
