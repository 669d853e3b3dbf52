"""NumPy kernels that run on executors, over Arrow batches of rows partitioned by Spark.

They cover dense matrix products and recurrences, for which Spark has no native expression.
"""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIES_PER_CHUNK = 256


def make_chunked_kernel(
    kernel: Callable[..., pa.Array], *args
) -> Callable[[pa.Array], pa.Array]:
    """Wrap a kernel to process each batch in chunks. Batches are sized by row count and each row
    holds an entire series, so chunking keeps the kernel's intermediate arrays small."""

    def apply(demand: pa.Array) -> pa.Array:
        starts = range(0, len(demand), SERIES_PER_CHUNK)
        chunks = (demand.slice(start, SERIES_PER_CHUNK) for start in starts)
        return pa.concat_arrays([kernel(chunk, *args) for chunk in chunks])

    return apply


def _to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list, mapping null to NaN."""
    values = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), -1)


def _to_list_array(values: pa.Array, length: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, length, dtype=np.int32), values
    )


def _to_struct_array(**fields: np.ndarray) -> pa.Array:
    """Combine columns into a struct array, mapping NaN to null."""
    columns = [pa.array(values.ravel(), from_pandas=True) for values in fields.values()]
    return pa.StructArray.from_arrays(columns, list(fields))


def lagged_correlations(demand: pa.Array, lags: Sequence[int]) -> pa.Array:
    """Compute the non-null pair count and the autocorrelation for each series and lag."""
    series = _to_matrix(demand)
    is_observed = ~np.isnan(series)
    series = np.where(is_observed, series, 0)
    pair_counts = np.zeros((len(series), len(lags)), np.int64)
    correlations = np.full(pair_counts.shape, np.nan)
    for lag_index, lag in enumerate(lags):
        pair_mask = (is_observed[:, lag:] & is_observed[:, :-lag]).astype(float)
        pair_counts[:, lag_index] = count = pair_mask.sum(axis=1)
        current, lagged = (
            (values - (np.vecdot(values, pair_mask) / np.maximum(count, 1))[:, None])
            * pair_mask
            for values in (series[:, lag:], series[:, :-lag])
        )
        denominator = np.sqrt(np.vecdot(current, current) * np.vecdot(lagged, lagged))
        np.divide(
            np.vecdot(current, lagged),
            denominator,
            correlations[:, lag_index],
            where=denominator > 0,
        )
    lag_days = np.tile(np.array(lags, np.int32), len(series))
    return _to_list_array(
        _to_struct_array(
            lag_days=lag_days, pairs=pair_counts, correlation=correlations
        ),
        len(lags),
    )


def exponential_smoothing(demand: pa.Array, weights: Sequence[float]) -> pa.Array:
    """Compute the final level and sum of squared one-step errors for each series and weight.

    Smoothing starts at the first sale of each series and skips missing days. Each daily update is
    vectorized across all series and weights in the batch.
    """
    series = _to_matrix(demand)
    has_sale = series > 0
    is_observed = np.logical_or.accumulate(has_sale, axis=1) & ~np.isnan(series)
    series = np.where(is_observed, series, 0.0)
    alpha = np.tile(np.array(weights, float), (len(series), 1))
    first_sale = np.take_along_axis(
        series, has_sale.argmax(axis=1, keepdims=True), axis=1
    )
    level = first_sale * np.ones_like(alpha)
    squared_error = np.zeros_like(alpha)
    for day in range(series.shape[1]):
        error = (series[:, day, None] - level) * is_observed[:, day, None]
        squared_error += error * error
        level += alpha * error
    counts = is_observed.sum(axis=1).repeat(len(weights))
    fits = _to_struct_array(
        squared_error=squared_error, alpha=alpha, level=level, observations=counts
    )
    return _to_list_array(fits, len(weights))


def cross_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch by its first column into least-squares sufficient statistics:
    the Gram matrix (``products``) and each column's minimum (``low``) and maximum (``high``).
    """
    for batch in batches:
        keys = batch.column(0).dictionary_encode()
        order = np.argsort(keys.indices, kind="stable")
        matrix = np.column_stack([column.to_numpy() for column in batch.columns[1:]])[
            order
        ]
        groups = np.split(matrix, np.cumsum(np.bincount(keys.indices))[:-1])
        yield pa.record_batch(
            {
                batch.schema.names[0]: keys.dictionary,
                "products": [(rows.T @ rows).ravel() for rows in groups],
                "low": [rows.min(axis=0) for rows in groups],
                "high": [rows.max(axis=0) for rows in groups],
            }
        )


def ridge_coefficients(
    products: pa.Array, min_values: pa.Array, max_values: pa.Array, penalty: float
) -> pa.Array:
    """Solve for the ridge intercept and slopes from the :func:`cross_products` of the columns
    ``1, features..., label``. The penalty applies to standardized slopes, and constant features
    get a zero slope."""
    solutions = []
    for gram, is_varying in zip(
        _to_matrix(products), _to_matrix(min_values) < _to_matrix(max_values)
    ):
        moments = gram.reshape(len(is_varying), -1) / gram[0]
        means = moments[0]
        covariance = moments - np.outer(means, means)
        active = np.flatnonzero(
            is_varying[:-1] & (covariance.diagonal() > 1e-12 * means**2)[:-1]
        )
        regularized_cov = covariance[np.ix_(active, active)] * (
            1 + penalty * np.eye(len(active))
        )
        coefficients = np.zeros(len(means) - 1)
        coefficients[active] = np.linalg.solve(regularized_cov, covariance[active, -1])
        coefficients[0] = means[-1] - coefficients @ means[:-1]
        solutions.append(coefficients)
    return pa.array(solutions, pa.list_(pa.float64()))
