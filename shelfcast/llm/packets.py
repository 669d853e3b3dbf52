"""Pack many small integer rows into one binary value, so a shuffle moves one row per shard."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfcast.llm import arrays

PACKET_SCHEMA = "shard bigint, kind string, data binary"
_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int64(), "kind": pa.string(), "data": pa.binary()}
)


def compress_columns(*columns: np.ndarray) -> bytes:
    """Dictionary-encode and compress 64-bit integer columns. The first column is also
    delta-encoded, so compression is best when it is sorted."""
    ids, dictionary = pd.factorize(np.concatenate(columns), size_hint=len(columns[0]))
    order = np.argsort(dictionary)
    codes = np.empty(len(dictionary), np.min_scalar_type(len(dictionary)))
    codes[order] = np.arange(len(dictionary))
    codes = codes[ids].reshape(len(columns), -1)
    codes[0, 1:] = np.diff(codes[0])
    planes = _byte_planes(np.diff(dictionary[order], prepend=0), *codes)
    header = np.array([len(dictionary), *codes.shape], np.int64).tobytes()
    return header + pa.compress(np.concatenate(planes), "zstd", asbytes=True)


def decompress_columns(data: bytes) -> list[np.ndarray]:
    header = np.frombuffer(data, np.int64, 3)
    n_distinct, n_columns, n_rows = header.tolist()
    deltas = np.empty(n_distinct, np.int64)
    codes = np.empty((n_columns, n_rows), np.min_scalar_type(n_distinct))
    decompressed = pa.decompress(
        data[header.nbytes :], deltas.nbytes + codes.nbytes, "zstd"
    )
    reader = pa.BufferReader(decompressed)
    for plane in _byte_planes(deltas, *codes):
        plane[:] = np.frombuffer(reader.read(len(plane)), np.uint8)
    codes[0] = codes[0].cumsum(dtype=codes.dtype)
    return list(deltas.cumsum().take(codes))


def _byte_planes(*columns: np.ndarray) -> list[np.ndarray]:
    """Return views of each column's bytes grouped by significance, which improves compression."""
    return [
        plane
        for column in columns
        for plane in column.view(np.uint8).reshape(-1, column.itemsize).T
    ]


def to_table(packets: Iterable[tuple[int, str, bytes]]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(_ARROW_SCHEMA.names, row)) for row in packets], _ARROW_SCHEMA
    )


def partition_by_shard(
    shards: np.ndarray, kind: str, hashes: np.ndarray, *columns: np.ndarray
) -> pa.Table:
    """Partition rows into one packet of the given ``kind`` per non-empty shard."""
    order = arrays.stable_argsort(shards, (hashes >> 32) + 2**31)
    shards, columns = shards[order], [column[order] for column in (hashes, *columns)]
    return to_table(
        (
            shards[start],
            kind,
            compress_columns(*(column[start:stop] for column in columns)),
        )
        for start, stop in pairwise(arrays.run_offsets(shards))
    )


def iter_payloads(packets: pa.Table, kind: str) -> Iterator[list[np.ndarray]]:
    """Yield the decompressed columns of each packet of the given ``kind``."""
    rows = zip(packets["kind"].to_pylist(), packets["data"])
    return (
        decompress_columns(data.as_py())
        for packet_kind, data in rows
        if packet_kind == kind
    )


def concat_columns(
    batches: Iterable[Iterable[np.ndarray]], n_columns: int
) -> list[np.ndarray]:
    """Concatenate ``batches`` in order into ``n_columns`` column arrays."""
    return [
        np.concatenate(column)
        for column in zip(np.zeros((n_columns, 0), np.int64), *batches)
    ]


def collect_columns(packets: pa.Table, kind: str, n_columns: int) -> list[np.ndarray]:
    return concat_columns(iter_payloads(packets, kind), n_columns)
