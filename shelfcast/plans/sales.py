"""Jobs that summarize sales and prices."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import patterns, prices, series, summaries
from shelfcast.operators.reshape import filter_by_ids, sum_units_sold
from shelfcast.sources.records import create_dataframe
from shelfcast.sources.tables import Tables
from shelfcast.sources.workspace import Workspace, checkpoint


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold by product category."""
    tables = Tables(spark, data_dir)
    return summaries.demand_by(tables.sales(), tables.template(), ["cat_id"])


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold by state and store."""
    tables = Tables(spark, data_dir)
    return summaries.demand_by(
        tables.sales(), tables.template(), ["state_id", "store_id"]
    )


def sales_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold by item across all stores."""
    tables = Tables(spark, data_dir)
    return summaries.demand_by(tables.sales(), tables.template(), ["item_id"])


def top_items(
    spark: SparkSession, data_dir: str, *, count: int = summaries.TOP_ITEMS
) -> DataFrame:
    """List the best-selling items across all stores."""
    return summaries.top_items(sales_by_item(spark, data_dir), count)


def top_items_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the best-selling items by store and year, with their share of the store's units."""
    return summaries.top_items_per_store(Tables(spark, data_dir).sales())


def item_volume_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items by units sold and assign ABC classes by cumulative share."""
    return summaries.item_volume_classes(Tables(spark, data_dir).sales())


def series_history(
    spark: SparkSession, data_dir: str, *, ids: Sequence[str] = ()
) -> DataFrame:
    """Return the last year of chart data for ``ids``, defaulting to each category's best seller."""
    sales = Tables(spark, data_dir).sales()
    if ids:
        return summaries.series_history(
            sales, create_dataframe(spark, zip(ids), "id string")
        )
    return summaries.series_history(
        sales, checkpoint(summaries.best_selling_series(sales))
    )


def hierarchy_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly units at every product and location level, with a year-over-year comparison."""
    return summaries.hierarchy_monthly_sales(Tables(spark, data_dir).sales())


def approx_items_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly count of distinct items sold by store, by state and chain-wide."""
    return summaries.items_sold_monthly(Tables(spark, data_dir).sales())


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly revenue by store and department."""
    tables = Tables(spark, data_dir)
    return summaries.weekly_revenue(tables.sales(), tables.prices(), tables.calendar())


def event_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure demand uplift by calendar event and category."""
    tables = Tables(spark, data_dir)
    return patterns.compute_event_uplift(tables.sales(), tables.calendar())


def snap_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand on SNAP (food benefit) days with other days, by state and department."""
    tables = Tables(spark, data_dir)
    return patterns.compute_snap_uplift(tables.sales(), tables.calendar())


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-of-week and monthly seasonality by store and category."""
    return patterns.compute_seasonal_profile(Tables(spark, data_dir).sales())


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily demand by store and category."""
    return patterns.compute_demand_quantiles(Tables(spark, data_dir).sales())


def demand_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' autocorrelation at lags of 28 to 56 days, to guide lag selection."""
    return patterns.compute_demand_autocorrelation(Tables(spark, data_dir).sales())


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's price elasticity from its weekly sales."""
    tables = Tables(spark, data_dir)
    return patterns.estimate_price_elasticity(
        tables.sales(), tables.prices(), tables.calendar()
    )


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse weekly prices into constant-price periods."""
    tables = Tables(spark, data_dir)
    return prices.compute_price_spells(tables.prices(), tables.calendar())


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series' selling period, demand intermittency and demand variability."""
    return series.profile_series(Tables(spark, data_dir).sales())


def zero_sales_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long runs of zero sales, which suggest stockouts or delistings."""
    tables = Tables(spark, data_dir)
    return series.find_zero_sales_runs(
        tables.sales(), tables.prices(), tables.calendar()
    )


def sample_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share: Fraction = series.SAMPLE_FRACTION,
    seed: int = series.SAMPLE_SEED,
) -> DataFrame:
    """Write a reproducible series sample, stratified by store and category, for quick experiments."""
    tables = Tables(spark, data_dir)
    sales = tables.sales()
    source_paths = tables.paths("sales_wide")
    workspace = Workspace.for_job(
        spark, output_dir, source_paths, "sample", share, seed
    )
    sampled_series_df = workspace.store(
        "drawn_series", series.draw_stratified_sample(sales, share, seed)
    )
    sampled_sales_df = workspace.store(
        "sales_wide.parquet", filter_by_ids(sales, sampled_series_df)
    )
    units_df = sum_units_sold(sampled_sales_df, ["id"]).hint("shuffle_hash")
    return sampled_series_df.join(units_df, "id").select(
        *sampled_series_df.columns, "units"
    )
