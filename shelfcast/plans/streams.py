"""Jobs that replay a stored feed as a stream and return the resulting output table.

Rerunning a job with the same ``output_dir`` resumes it from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import schemas
from shelfcast.sources.tables import Tables
from shelfcast.sources.workspace import Workspace
from shelfcast.streaming import reports, trials
from shelfcast.streaming.feed import replay_as_stream


def _replay_report_stream(tables: Tables, workspace: Workspace) -> DataFrame:
    return replay_as_stream(
        tables.path("store_reports"), schemas.REPORTS_SCHEMA, workspace
    )


def stream_current_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest units per store, item and day as reports and corrections arrive."""
    workspace = Workspace(spark, output_dir)
    report_stream = _replay_report_stream(Tables(spark, data_dir), workspace)
    return (
        reports.track_current_demand(report_stream, workspace)
        .catch_up()
        .drop("received_at")
    )


def stream_store_daily_units(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily unit totals per store, with corrections replacing earlier values."""
    workspace = Workspace(spark, output_dir)
    report_stream = _replay_report_stream(Tables(spark, data_dir), workspace)
    return reports.track_store_daily_units(report_stream, workspace).catch_up()


def stream_enrich_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich incoming reports with series, calendar and price data."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    report_stream = _replay_report_stream(tables, workspace)
    return reports.enriched_reports(
        report_stream, tables.sales(), tables.prices(), tables.calendar(), workspace
    ).catch_up()


def stream_report_delays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor report volume, invalid reports and arrival delays by store and hour."""
    workspace = Workspace(spark, output_dir)
    report_stream = _replay_report_stream(Tables(spark, data_dir), workspace)
    return reports.track_report_delays(report_stream, workspace).catch_up()


def stream_baseline_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the error of the 28-day-lag forecast as actuals for the forecast horizon arrive."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    report_stream = _replay_report_stream(tables, workspace)
    return (
        reports.track_baseline_error(report_stream, tables.sales(), workspace)
        .catch_up()
        .drop("squared_error")
    )


def stream_demand_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the short-window demand features for the second horizon as reports arrive."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    report_stream = _replay_report_stream(tables, workspace)
    return reports.demand_features(report_stream, tables.sales(), workspace).catch_up()


def stream_search_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the status of running hyperparameter searches from their trial log."""
    workspace = Workspace(spark, output_dir)
    trial_stream = replay_as_stream(
        Tables(spark, data_dir).path("search_trials"), schemas.TRIALS_SCHEMA, workspace
    )
    return trials.track_search_status(trial_stream, workspace).catch_up()
