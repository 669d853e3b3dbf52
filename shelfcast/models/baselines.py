"""Per-series baseline forecasts used to benchmark the global model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import kernels
from shelfcast.functions.statistics import rmse
from shelfcast.operators.features import (
    DEMAND_MEAN_FEATURES,
    extend_span_for_lookback,
    with_window_features,
)
from shelfcast.operators.reshape import explode_daily_demand, pack_history, explode_days
from shelfcast.timeline import Timeline

BASELINE_FEATURES = ("lag_t28", *DEMAND_MEAN_FEATURES)
SMOOTHING_ALPHAS = (0.02, 0.05, 0.1, 0.2, 0.5)
CROSTON_ALPHA = 0.1


def compute_holdout_errors(sales: DataFrame) -> DataFrame:
    """Compute per-store validation RMSE for the baselines: lagged demand, rolling means and the
    global mean of training demand."""
    timeline = Timeline.of(sales)
    (train_mean,) = (
        explode_daily_demand(sales, [], timeline.training).agg(F.avg("demand")).first()
    )
    span = extend_span_for_lookback(timeline.validation, BASELINE_FEATURES)
    history = explode_days(pack_history(sales, ["id", "store_id"], span))
    return (
        with_window_features(history, BASELINE_FEATURES)
        .filter(F.col("day_no") >= timeline.validation.first)
        .withColumn("train_mean", F.lit(train_mean).cast("double"))
        .unpivot(
            ["store_id", "demand"],
            [*BASELINE_FEATURES, "train_mean"],
            "method",
            "prediction",
        )
        .groupBy("store_id", "method")
        .agg(
            F.regr_count("prediction", "demand").alias("pairs"),
            rmse("prediction", "demand").alias("rmse"),
        )
    )


def forecast_exponential_smoothing(
    sales: DataFrame, alphas: Sequence[float] = SMOOTHING_ALPHAS
) -> DataFrame:
    """Forecast each series with simple exponential smoothing, starting at its first sale and using
    the ``alpha`` with the lowest squared error. Ties go to the smallest ``alpha``."""
    smoothing_udf = F.arrow_udf(
        kernels.make_chunked_kernel(kernels.exponential_smoothing, alphas),
        "array<struct<squared_error: double, alpha: double, level: double, observations: bigint>>",
    )
    best_fits = pack_history(sales).select(
        "id", F.array_min(smoothing_udf("demand")).alias("fit")
    )
    num_residuals = F.col("fit.observations") - 1
    return best_fits.select(
        "id",
        "fit.observations",
        F.when(num_residuals >= 0, F.col("fit.alpha")).alias("alpha"),
        F.col("fit.level").alias("forecast"),
        F.when(
            num_residuals > 0, F.sqrt(F.col("fit.squared_error") / num_residuals)
        ).alias("rmse"),
    )


def forecast_croston(sales: DataFrame, alpha: float = CROSTON_ALPHA) -> DataFrame:
    """Forecast with Croston's method (1972): smoothed demand size / smoothed demand interval.

    Days with null demand are skipped. A series with fewer than two sales gets a forecast of 0.
    """

    def smooth(column: str) -> Column:
        initial_level = F.get(column, 0).cast("double")
        return F.aggregate(
            column, initial_level, lambda level, value: level + alpha * (value - level)
        )

    sale_days = F.transform("known", lambda units, day: F.when(units > 0, day))
    intervals = F.transform("sale_days", lambda day, i: day - F.get("sale_days", i - 1))
    return (
        pack_history(sales)
        .select("id", F.array_compact("demand").alias("known"))
        .select(
            "id",
            F.filter("known", lambda units: units > 0).alias("sizes"),
            F.array_compact(sale_days).alias("sale_days"),
        )
        .withColumn("gaps", F.array_compact(intervals))
        .select(
            "id",
            F.array_size("sizes").cast("bigint").alias("selling_days"),
            smooth("sizes").alias("smoothed_size"),
            smooth("gaps").alias("smoothed_gap"),
        )
        .withColumn(
            "forecast", F.zeroifnull(F.col("smoothed_size") / F.col("smoothed_gap"))
        )
    )
