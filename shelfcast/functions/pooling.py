"""Rolling statistics computed on executors, over array columns that each hold an entire series.

Partial aggregates are merged in the same order as in ``operators.rolling``, so the results are
bitwise identical.
"""

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small enough for a chunk's partial aggregates to fit in the CPU cache.
SERIES_PER_CHUNK = 8


def compute_rolling_windows(
    batches: Iterator[pa.RecordBatch],
    windows: Mapping[str, tuple],
    block_days: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    """Explode series arrays into one row per element, adding its index (``step``) and a column for
    each of ``windows``, which maps output names to ``(array column, statistic, days, shift)``.
    """
    source_columns = sorted({source for source, *_ in windows.values()})
    for batch in batches:
        for start in range(0, len(batch), SERIES_PER_CHUNK):
            chunk = batch.slice(start, SERIES_PER_CHUNK)
            lengths = chunk[source_columns[0]].value_lengths().to_numpy()
            parent_indices = np.arange(len(chunk)).repeat(lengths)
            columns = {
                name: (
                    values.flatten()
                    if pa.types.is_list(values.type)
                    else values.take(parent_indices)
                )
                for name, values in zip(chunk.column_names, chunk.columns)
            }
            columns["step"] = np.concatenate(
                [np.arange(count, dtype=np.int32) for count in lengths]
            )
            caches = {
                source: _WindowStatsCache(columns[source], block_days)
                for source in source_columns
            }
            for name, (source, statistic, window_days, shift) in windows.items():
                with np.errstate(all="ignore"):
                    values = np.roll(
                        caches[source].statistic(statistic, window_days), shift
                    )
                is_incomplete = columns["step"] < shift + window_days - 1
                columns[name] = pa.array(values, mask=is_incomplete | np.isnan(values))
            yield pa.record_batch(columns)


class _WindowStatsCache(dict):
    """Trailing-window aggregates for each day of a set of concatenated series, keyed by
    ``(field, window length)``. Entries are computed lazily by merging smaller blocks.
    """

    def __init__(self, values: pa.Array, block_days: Sequence[int]):
        self["sum", 1] = self["max", 1] = values.cast(pa.float64()).to_numpy(
            zero_copy_only=False
        )
        self._block_days = block_days

    def statistic(self, statistic: str, n: int) -> np.ndarray:
        if statistic == "max":
            return self["max", n]
        total = self["sum", n]
        if statistic == "mean":
            return total / n
        m2 = self["m2", n]
        is_constant = m2 * n - 1e-28 * total * total <= 0
        if statistic == "std":
            return np.where(is_constant, 0, np.sqrt(m2 / (n - 1)))
        if statistic == "skew":
            skew = n * math.sqrt(n - 1) / (n - 2) * self["m3", n] / (m2 * np.sqrt(m2))
            return np.where(is_constant, 0, skew)
        excess_kurtosis = n * self["m4", n] / (m2 * m2) - 3
        return np.where(
            is_constant,
            -3,
            (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * excess_kurtosis + 6),
        )

    def __missing__(self, key: tuple[str, int]) -> np.ndarray:
        self[key] = reduce(np.maximum if key[0] == "max" else np.add, self._terms(*key))
        return self[key]

    def _terms(self, field: str, window_days: int) -> Iterator[np.ndarray]:
        shift = 0
        for block_size in reversed(self._block_days):
            while block_size < window_days and shift + block_size <= window_days:
                yield from self._share(field, window_days, block_size, shift)
                shift += block_size

    def _share(
        self, field: str, window_days: int, n: int, shift: int
    ) -> Iterator[np.ndarray]:
        """Yield the terms that the ``n``-day block at lag ``shift`` contributes to ``field``."""

        def get_block_stat(name: str) -> np.ndarray:
            return np.roll(self[name, n], shift)

        if field in ("sum", "max"):
            yield get_block_stat(field)
            return
        delta = get_block_stat("sum") * (1 / n) - self["sum", window_days] * (
            1 / window_days
        )
        if n == 1:
            yield reduce(np.multiply, [delta] * int(field.removeprefix("m")))
            return
        yield get_block_stat(field)
        if field == "m2":
            yield n * delta * delta
        elif field == "m3":
            yield delta * (3 * get_block_stat("m2") + n * delta * delta)
        else:
            yield delta * (
                4 * get_block_stat("m3")
                + delta * (6 * get_block_stat("m2") + n * delta * delta)
            )
