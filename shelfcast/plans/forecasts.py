"""Jobs that validate, evaluate and submit issued forecasts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import RUN_KEY
from shelfcast.concurrency import run_jobs
from shelfcast.operators import accuracy, calibration, scaled_error, submission
from shelfcast.sources.tables import Tables
from shelfcast.sources.workspace import Workspace, checkpoint


def _load_forecast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return accuracy.match_forecasts_to_actuals(tables.forecasts(), tables.sales())


def audit_forecast_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids that would make a run's submission invalid."""
    tables = Tables(spark, data_dir)
    return submission.audit_runs(tables.forecasts(), tables.template())


def write_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's submission as CSV, and save the ids rejected as incomplete."""
    tables = Tables(spark, data_dir)
    source_paths = tables.paths("issued_forecasts", "forecast_template")
    workspace = Workspace.for_job(spark, output_dir, source_paths, "submissions")
    pivoted_df = checkpoint(submission.pivot_forecasts(tables.forecasts()))
    submissions_df = checkpoint(
        submission.run_submissions(pivoted_df, tables.template())
    )
    run_jobs(
        spark,
        lambda: workspace.stage(
            "submissions",
            partial(submission.write_submission, submissions_df, by=RUN_KEY),
        ),
        lambda: workspace.store("rejected_ids", submission.incomplete_ids(pivoted_df)),
    )
    return submissions_df


def forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every run against actual sales."""
    tables = Tables(spark, data_dir)
    return accuracy.compute_run_errors(tables.forecasts(), tables.sales())


def forecast_error_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's error with a naive baseline at each step of the forecast horizon."""
    tables = Tables(spark, data_dir)
    return accuracy.compute_errors_by_step(tables.forecasts(), tables.sales())


def store_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item forecasts and actual sales by store and day."""
    return accuracy.aggregate_store_daily_forecast(
        _load_forecast_pairs(spark, data_dir)
    )


def worst_forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten series with the largest error for each model and store."""
    return accuracy.find_worst_series(_load_forecast_pairs(spark, data_dir))


def hierarchy_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run at all twelve hierarchy levels, from individual series to the chain total."""
    return accuracy.compute_hierarchy_errors(_load_forecast_pairs(spark, data_dir))


def weighted_scaled_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue-weighted root mean squared scaled error (WRMSSE) by run and level."""
    tables = Tables(spark, data_dir)
    return scaled_error.compute_weighted_scaled_error(
        tables.forecasts(), tables.sales(), tables.prices(), tables.calendar()
    )


def blend_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the models' forecasts, weighting each by its historical accuracy on the series."""
    tables = Tables(spark, data_dir)
    return calibration.blend(accuracy.join_actuals(tables.forecasts(), tables.sales()))


def forecast_intervals(
    spark: SparkSession, data_dir: str, *, lower: int = 10, upper: int = 90
) -> DataFrame:
    """Compute each forecast's prediction interval from percentiles of its model's past errors."""
    tables = Tables(spark, data_dir)
    forecasts = accuracy.join_actuals(tables.forecasts(), tables.sales())
    return calibration.compute_prediction_intervals(forecasts, lower, upper)
