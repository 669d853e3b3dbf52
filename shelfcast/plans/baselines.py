"""Baseline forecasting jobs, used as benchmarks for the models."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import baselines
from shelfcast.sources.tables import Tables


def baseline_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout RMSE by store for a lag, four rolling means and the overall mean."""
    return baselines.compute_holdout_errors(Tables(spark, data_dir).sales())


def smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit simple exponential smoothing to every series."""
    return baselines.forecast_exponential_smoothing(Tables(spark, data_dir).sales())


def intermittent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every series with Croston's method, which smooths demand sizes and intervals."""
    return baselines.forecast_croston(Tables(spark, data_dir).sales())
