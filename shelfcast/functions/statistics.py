"""Aggregate expressions for scoring and profiling, and deterministic random sampling."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(values: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def root_mean_square(errors: Column) -> Column:
    errors = errors.cast("double")
    return F.sqrt(F.avg(errors * errors))


def rmse(prediction: str, actual: str) -> Column:
    """Compute the root mean squared error over rows where both columns are non-null."""
    return root_mean_square(F.col(prediction).cast("double") - F.col(actual))


def has_multiple_values(values: Column | str) -> Column:
    """Check whether a group has at least two distinct values.

    Unlike a variance check, this is not affected by floating-point rounding.
    """
    return F.min(values) < F.max(values)


def correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs, or null if either column is constant."""
    both_not_null = x.isNotNull() & y.isNotNull()
    denominator = F.sqrt(F.regr_sxx(y, x)) * F.sqrt(F.regr_syy(y, x))
    return F.when(
        has_multiple_values(F.when(both_not_null, x))
        & has_multiple_values(F.when(both_not_null, y)),
        F.try_divide(F.regr_sxy(y, x), denominator),
    )


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform sample from [0, 1) that depends only on the seed and keys.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)


def deterministic_normal(seed: int, *keys: Column | str) -> Column:
    """Return a standard normal sample that depends only on the seed and keys (Box-Muller)."""
    radius = F.sqrt(-2 * F.log1p(-deterministic_uniform(seed, F.lit("radius"), *keys)))
    return radius * F.cos(math.tau * deterministic_uniform(seed, F.lit("angle"), *keys))
