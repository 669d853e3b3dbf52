"""Streaming tables built from the feed of daily store reports.

Results are independent of duplicate deliveries, arrival order and micro-batch boundaries.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import STORE_ITEM_KEY, REPORT_KEY
from shelfcast.concurrency import run_jobs
from shelfcast.functions.days import date_to_day_number
from shelfcast.operators.features import DEMAND_SHIFT, extend_span_for_lookback
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.operators.refresh import feature_history, stretch_features
from shelfcast.operators.reports import (
    DAYS_TO_REPORT,
    apply_reported_units,
    delay_days,
    enrich_reports,
    is_valid,
    latest_reports,
    latest_version,
    reported_units,
)
from shelfcast.operators.reshape import build_history_segments, build_product_dimension
from shelfcast.sources.versioned import VersionedTable
from shelfcast.sources.workspace import Workspace, checkpoint
from shelfcast.streaming.feed import StreamingTableWriter
from shelfcast.streaming.totals import upsert_aggregates, update_totals_with_retractions
from shelfcast.timeline import Timeline

SHORT_WINDOW_FEATURES = (
    "lag_t28",
    "rolling_mean_t7",
    "rolling_std_t7",
    "rolling_mean_t30",
    "rolling_std_t30",
)


def _deduplicate_reports(feed: DataFrame) -> DataFrame:
    return feed.dropDuplicates(["report_id"])


def _filter_new_reports(batch: DataFrame, seen_table: VersionedTable) -> DataFrame:
    """Deduplicate the batch and drop reports whose IDs are already in ``seen_table``."""
    reports = _deduplicate_reports(batch)
    if not seen_table.exists():
        return reports
    report_id = F.col("report_id")
    seen_ids = seen_table.read()
    min_id, max_id, has_null_id = batch.agg(
        F.min(report_id), F.max(report_id), F.max(report_id.isNull())
    ).first()
    if has_null_id and not seen_ids.filter(report_id.isNull()).isEmpty():
        reports = reports.filter(report_id.isNotNull())
    # The range predicate lets the scan skip the row groups of older reports.
    seen_ids = seen_ids.filter(report_id.between(min_id, max_id))
    return reports.join(seen_ids.hint("merge"), "report_id", "left_anti").select(
        batch.columns
    )


def _process_valid_reports(
    feed: DataFrame, table: VersionedTable, apply_fn: Callable[[DataFrame, int], object]
) -> StreamingTableWriter:
    """Deduplicate reports, pass the valid ones to ``apply_fn`` and quarantine the invalid ones.

    Processed IDs are tracked in a table. Keeping them in streaming state would hold them all on
    the executor heap and disable adaptive query execution for the batches.
    """
    quarantine_table = VersionedTable(table.spark, f"{table.path}_quarantine")
    seen_table = VersionedTable(table.spark, f"{table.path}_seen")

    def route_reports(batch: DataFrame, version: int) -> None:
        reports = _filter_new_reports(batch, seen_table).persist()
        try:
            reports.count()
            run_jobs(
                table.spark,
                lambda: quarantine_table.write(
                    reports.filter(~is_valid()).hint("rebalance"), version
                ),
                lambda: apply_fn(reports.filter(is_valid()), version),
            )
            # Write the IDs last, so a replay either gets the same reports or finds all writes done.
            seen_table.write(reports.select("report_id").hint("rebalance"), version)
        finally:
            reports.unpersist()

    return StreamingTableWriter(feed, route_reports, table, stateful=False)


def track_current_demand(feed: DataFrame, workspace: Workspace) -> StreamingTableWriter:
    """Track the latest valid report and the number of ``versions`` per store, item and date."""
    table = workspace.table("current_demand", REPORT_KEY, date_column="sale_date")

    def aggregate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*REPORT_KEY)
            .agg(latest_version().alias("latest"), F.sum("versions").alias("versions"))
            .select(*REPORT_KEY, "latest.*", "versions")
        )

    def apply_batch(reports: DataFrame, version: int) -> None:
        upsert_aggregates(
            table, reports.withColumn("versions", F.lit(1)), aggregate, version
        )

    return _process_valid_reports(feed, table, apply_batch)


def enriched_reports(
    feed: DataFrame,
    sales: DataFrame,
    prices: DataFrame,
    calendar: DataFrame,
    workspace: Workspace,
) -> StreamingTableWriter:
    """Enrich valid, deduplicated reports with series, calendar and price attributes."""
    table = workspace.table("enriched_reports")
    product_dim = broadcast_if_small(checkpoint(build_product_dimension(sales)))
    # Sort by week so that each batch can skip the row groups of other weeks.
    prices = Workspace(workspace.spark).store(
        "prices", prices.orderBy("wm_yr_wk", *STORE_ITEM_KEY)
    )

    def apply_batch(reports: DataFrame, version: int) -> None:
        table.write(enrich_reports(reports, product_dim, prices, calendar), version)

    return _process_valid_reports(feed, table, apply_batch)


def track_report_delays(feed: DataFrame, workspace: Workspace) -> StreamingTableWriter:
    """Track total, invalid and late report counts and maximum delay per store and hour received."""
    hourly_key = ["store_id", "received_date", "received_hour"]
    table = workspace.table("report_delays", hourly_key, date_column="received_date")
    delay = F.when(is_valid(), delay_days())

    def aggregate(df: DataFrame) -> DataFrame:
        counts = (F.sum(name).alias(name) for name in ("reports", "invalid", "late"))
        return df.groupBy(hourly_key).agg(
            *counts, F.max("max_delay_days").alias("max_delay_days")
        )

    metrics = _deduplicate_reports(feed).select(
        "store_id",
        F.to_date("received_at").alias("received_date"),
        F.hour("received_at").alias("received_hour"),
        F.lit(1).alias("reports"),
        (~is_valid()).cast("int").alias("invalid"),
        F.when(delay > DAYS_TO_REPORT, 1).otherwise(0).alias("late"),
        delay.alias("max_delay_days"),
    )
    return StreamingTableWriter(
        metrics,
        lambda batch, version: upsert_aggregates(table, batch, aggregate, version),
        table,
    )


def track_store_daily_units(
    feed: DataFrame, workspace: Workspace
) -> StreamingTableWriter:
    """Track items reported, items sold and total units per store and sale date."""
    table = workspace.table(
        "store_daily_units", ["store_id", "sale_date"], date_column="sale_date"
    )
    state_table = workspace.table(
        "store_daily_units_counted", REPORT_KEY, date_column="sale_date"
    )
    measures = {
        "items": F.lit(1),
        "items_sold": (F.col("units") > 0).cast("int"),
        "units": F.col("units"),
    }

    def apply_batch(reports: DataFrame, version: int) -> None:
        update_totals_with_retractions(table, state_table, reports, measures, version)

    return StreamingTableWriter(
        latest_reports(feed).select(*REPORT_KEY, "units"), apply_batch, table
    )


def track_baseline_error(
    feed: DataFrame, sales: DataFrame, workspace: Workspace
) -> StreamingTableWriter:
    """Track the 28-day seasonal naive forecast error over the horizon, by category and date."""
    table = workspace.table("baseline_error", ["cat_id", "sale_date"])
    state_table = workspace.table(
        "baseline_error_counted", REPORT_KEY, date_column="sale_date"
    )
    horizon = Timeline.of(sales).horizon
    lagged_demand = build_history_segments(
        sales, ["cat_id", *STORE_ITEM_KEY], horizon.shifted(-DEMAND_SHIFT)
    )
    forecasts = broadcast_if_small(checkpoint(lagged_demand))
    forecast = F.get(
        "demand", date_to_day_number("sale_date") - DEMAND_SHIFT - F.col("first_day")
    )
    error = F.col("units").cast("decimal(18)") - F.col("forecast")
    measures = {
        "pairs": F.lit(1),
        "actual_units": F.col("units"),
        "forecast_units": F.col("forecast"),
        "squared_error": error * error,
    }
    derived_columns = {
        "rmse": F.sqrt(F.col("squared_error").cast("double") / F.col("pairs"))
    }

    def apply_batch(reports: DataFrame, version: int) -> None:
        matched = reports.join(forecasts, list(STORE_ITEM_KEY)).filter(
            forecast.isNotNull()
        )
        pairs = matched.select(
            "cat_id", *REPORT_KEY, "units", forecast.alias("forecast")
        )
        update_totals_with_retractions(
            table, state_table, pairs, measures, version, derived_columns
        )

    return StreamingTableWriter(latest_reports(feed, horizon), apply_batch, table)


def demand_features(
    feed: DataFrame, sales: DataFrame, workspace: Workspace
) -> StreamingTableWriter:
    """Recompute the second horizon's short-window demand features for series with new reports."""
    timeline = Timeline.of(sales)
    horizon = timeline.second_horizon
    table = workspace.table("demand_features", ["id", "date"])
    history_table = workspace.table("recent_demand", STORE_ITEM_KEY)

    def compute_features(series: DataFrame) -> DataFrame:
        features = stretch_features(series, horizon, SHORT_WINDOW_FEATURES)
        return features.withColumn("lag_t28", F.col("lag_t28").cast("int"))

    def apply_batch(reports: DataFrame, version: int) -> None:
        series = history_table.lookup(reports).join(
            reported_units(reports), list(STORE_ITEM_KEY)
        )
        series = checkpoint(apply_reported_units(series))
        run_jobs(
            table.spark,
            lambda: history_table.write(series, version),
            lambda: table.write(compute_features(series), version),
        )

    history_table.create(feature_history(sales, horizon, SHORT_WINDOW_FEATURES))
    table.create(compute_features(history_table.read()))
    report_span = (
        extend_span_for_lookback(horizon, SHORT_WINDOW_FEATURES) & timeline.panel
    )
    return StreamingTableWriter(latest_reports(feed, report_span), apply_batch, table)
