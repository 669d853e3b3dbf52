"""Hyperparameter search space for the boosted-tree model."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import constant_array
from shelfcast.functions.statistics import deterministic_uniform

SEED = 42
SEARCH_TRIALS = 100

INTEGER = "integer"
UNIFORM = "uniform"
LOG_UNIFORM = "log-uniform"


class Hyperparameter(NamedTuple):
    setting: str
    low: float
    high: float
    prior: str


# Each hyperparameter with its inclusive bounds and prior distribution.
SEARCH_SPACE = (
    Hyperparameter("learning_rate", 1e-7, 1.0, LOG_UNIFORM),
    Hyperparameter("num_leaves", 2, 100, INTEGER),
    Hyperparameter("max_depth", 0, 100, INTEGER),
    Hyperparameter("min_child_samples", 1, 50, INTEGER),
    Hyperparameter("max_bin", 100, 1000, INTEGER),
    Hyperparameter("subsample", 0.01, 1.0, UNIFORM),
    Hyperparameter("subsample_freq", 0, 10, INTEGER),
    Hyperparameter("colsample_bytree", 0.01, 1.0, UNIFORM),
    Hyperparameter("min_child_weight", 1e-7, 10, UNIFORM),
    Hyperparameter("subsample_for_bin", 100000, 500000, INTEGER),
    Hyperparameter("reg_lambda", 1e-9, 1000, LOG_UNIFORM),
    Hyperparameter("reg_alpha", 1e-9, 1.0, LOG_UNIFORM),
    Hyperparameter("scale_pos_weight", 1e-6, 500, LOG_UNIFORM),
    Hyperparameter("n_estimators", 50, 500, INTEGER),
)
HYPERPARAMETER_NAMES = tuple(param.setting for param in SEARCH_SPACE)


def _space_to_array(space: Sequence[Hyperparameter]) -> Column:
    element_type = "struct<setting: string, low: double, high: double, prior: string>"
    return constant_array((param._asdict() for param in space), element_type)


def is_within_space(
    param_map: Column, space: Sequence[Hyperparameter] = SEARCH_SPACE
) -> Column:
    """Check that every hyperparameter in a map is in range and integer ones are whole numbers."""

    def is_valid(param: Column) -> Column:
        value = param_map[param["setting"]]
        has_valid_type = (param["prior"] != INTEGER) | (value == F.rint(value))
        return value.between(param["low"], param["high"]) & has_valid_type

    return F.forall(_space_to_array(space), is_valid)


def explode_search_space(space: Sequence[Hyperparameter] = SEARCH_SPACE) -> Column:
    """Generate one row per hyperparameter, with the fields of :class:`Hyperparameter` as columns.

    :func:`to_unit_interval` and :func:`from_unit_interval` read these columns.
    """
    return F.inline(_space_to_array(space))


def to_unit_interval(value: Column) -> Column:
    """Normalize a value to [0, 1] on the scale where its hyperparameter's prior is uniform."""
    low = F.col("low")
    high = F.col("high")
    prior = F.col("prior")
    return (
        F.when(prior == INTEGER, (value - low + 0.5) / (high - low + 1))
        .when(prior == LOG_UNIFORM, F.ln(value / low) / F.ln(high / low))
        .otherwise((value - low) / (high - low))
    )


def from_unit_interval(unit_value: Column) -> Column:
    """Map a uniform sample to a sample from the prior. Inverse of :func:`to_unit_interval`."""
    low = F.col("low")
    high = F.col("high")
    prior = F.col("prior")
    value = (
        F.when(prior == INTEGER, low + F.floor(unit_value * (high - low + 1)))
        .when(prior == LOG_UNIFORM, low * F.pow(high / low, unit_value))
        .otherwise(low + unit_value * (high - low))
    )
    return F.least(F.greatest(value, low), high)


def sample_candidates(
    searches: DataFrame,
    candidates: range = range(SEARCH_TRIALS),
    space: Sequence[Hyperparameter] = SEARCH_SPACE,
    seed: int = SEED,
) -> DataFrame:
    """Sample a ``value`` from the prior per distinct ``search_id``, candidate and hyperparameter.

    Sampling is deterministic: each value depends only on these three keys and the seed.
    """
    candidate_ids = F.sequence(
        F.lit(candidates[0]), F.lit(candidates[-1]), F.lit(candidates.step)
    )
    keys = ("search_id", "candidate", "setting")
    return (
        searches.select("search_id")
        .distinct()
        .select("*", F.explode(candidate_ids).alias("candidate"))
        .select("*", explode_search_space(space))
        .select(
            *keys, from_unit_interval(deterministic_uniform(seed, *keys)).alias("value")
        )
    )
