"""Ingestion jobs for price changes, store reports and new labels.

Every job can be rerun with the same output directory. Merge jobs then ingest only new data; the
others reuse their completed stages and reject a directory written from different inputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import STORE_ITEM_KEY, PRICE_KEY, SERIES_COLUMNS
from shelfcast.concurrency import run_jobs
from shelfcast.operators import encoding, price_updates, refresh, reports
from shelfcast.sources.csv_files import write_csv
from shelfcast.sources.tables import Tables
from shelfcast.sources.workspace import (
    Workspace,
    checkpoint,
    create_partitioned_by_month,
)
from shelfcast.timeline import DaySpan, Timeline


def ingest_price_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw price lines and write valid rows, quarantined lines and per-file status counts."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.for_job(
        spark, output_dir, tables.paths("price_lines"), "price files"
    )
    parsed = checkpoint(price_updates.parse_price_lines(tables.price_lines()))
    run_jobs(
        spark,
        lambda: workspace.store("price_changes", price_updates.good_lines(parsed)),
        lambda: workspace.store("quarantined_lines", price_updates.bad_lines(parsed)),
        lambda: workspace.store(
            "line_counts", parsed.groupBy("file_name", "status").count()
        ),
    )
    return parsed.drop("line")


def upsert_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming price changes into the price table and quarantine invalid lines."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    price_table = workspace.table("prices", PRICE_KEY)
    _, parsed = run_jobs(
        spark,
        lambda: price_table.create(price_updates.price_ledger(tables.prices())),
        lambda: checkpoint(price_updates.parse_price_lines(tables.price_lines())),
    )
    changes = price_updates.price_changes(
        price_table.read(), price_updates.good_lines(parsed)
    )
    quarantine_table = workspace.table("quarantined_lines", ["line_id"])
    run_jobs(
        spark,
        lambda: price_table.write(changes),
        lambda: quarantine_table.write(price_updates.bad_lines(parsed)),
    )
    return price_table.read()


def validate_store_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify reports as current, superseded or invalid, and write the current and invalid ones."""
    tables = Tables(spark, data_dir)
    sources = tables.paths("store_reports", "sales_wide", "retail_calendar")
    workspace = Workspace.for_job(spark, output_dir, sources, "report faults")
    classified = checkpoint(
        reports.classify_reports(tables.reports(), tables.sales(), tables.calendar())
    )
    status = F.col("status")
    is_invalid = ~status.isin(reports.CURRENT, reports.SUPERSEDED)
    run_jobs(
        spark,
        lambda: workspace.store(
            "current_reports", classified.filter(status == reports.CURRENT)
        ),
        lambda: workspace.store("quarantined_reports", classified.filter(is_invalid)),
    )
    return classified.select("report_id", "store_id", "copies", "status")


def report_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series that have reported for each store and new day."""
    tables = Tables(spark, data_dir)
    return reports.report_completeness(
        tables.reports(), tables.sales(), tables.prices(), tables.calendar()
    )


def merge_store_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new days and recounts into the long-format history and quarantine invalid reports."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    sales = tables.sales()
    demand_table = workspace.table("demand", ["id", "date"], date_column="date")
    _, matched = run_jobs(
        spark,
        lambda: create_partitioned_by_month(demand_table, reports.demand_ledger(sales)),
        lambda: checkpoint(
            reports.reports_by_series(tables.reports().distinct(), sales)
        ),
    )
    existing_demand = demand_table.lookup(reports.applying_reports(matched))
    quarantine_table = workspace.table("quarantined_reports", ["report_id"])
    run_jobs(
        spark,
        lambda: demand_table.write(reports.demand_changes(existing_demand, matched)),
        lambda: quarantine_table.write(matched.filter(F.col("fault").isNotNull())),
    )
    return demand_table.read().select("id", "date", "demand", "report_id", "action")


def extend_sales_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the reported horizon to the wide sales table, write it as CSV and return the new days."""
    tables = Tables(spark, data_dir)
    sales = tables.sales()
    new_days = Timeline.of(sales).horizon
    reported = reports.reported_units(
        reports.latest_reports(tables.reports(), new_days)
    )
    extended = reports.extend_sales(sales, checkpoint(reported))
    sources = tables.paths("store_reports", "sales_wide")
    workspace = Workspace.for_job(spark, output_dir, sources, "extended sales")
    workspace.stage("sales_wide.csv", lambda path: write_csv(extended, path))
    return extended.select(*SERIES_COLUMNS, *new_days.labels)


def refresh_demand_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored demand features with recounts and extend them over the second horizon."""
    tables = Tables(spark, data_dir)
    sales = tables.sales()
    timeline = Timeline.of(sales)
    feature_table = Workspace(spark, output_dir).table(
        "demand_features", ["id", "date"]
    )
    feature_table.create(refresh.demand_features(sales, timeline.horizon))
    both_horizons = DaySpan(timeline.horizon.first, timeline.second_horizon.last)
    recomputed = refresh.demand_features(sales, both_horizons, tables.reports())
    feature_table.write(
        refresh.changed_rows(recomputed, feature_table.read(), feature_table.key)
    )
    return feature_table.read()


def extend_label_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign codes to newly priced items and stores, preserving the codes that models rely on."""
    tables = Tables(spark, data_dir)
    dictionary = Workspace(spark, output_dir).table("label_dictionary")
    if not dictionary.exists():
        codes = encoding.assign_codes(
            encoding.get_distinct_labels(tables.sales(), STORE_ITEM_KEY)
        )
        dictionary.create(codes.withColumn("is_new", F.lit(False)))
    store_items = (
        tables.sales()
        .select(*STORE_ITEM_KEY)
        .union(tables.prices().select(*STORE_ITEM_KEY))
    )
    codes = encoding.assign_new_label_codes(
        dictionary.read(), encoding.get_distinct_labels(store_items, STORE_ITEM_KEY)
    )
    dictionary.write(codes.withColumn("is_new", F.lit(True)))
    return dictionary.read()
