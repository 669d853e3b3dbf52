"""Demand patterns: event and SNAP uplift, seasonality, price elasticity and autocorrelation."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import SNAP_FLAG_BY_STATE
from shelfcast.functions import kernels
from shelfcast.functions.arrays import constant_array
from shelfcast.functions.days import lookup_date_field
from shelfcast.functions.statistics import total, has_multiple_values
from shelfcast.operators.calendar import WeekIndex, join_calendar, select_calendar_days
from shelfcast.operators.prices import pack_history_with_prices
from shelfcast.operators.reshape import explode_daily_demand, pack_history
from shelfcast.timeline import DaySpan, Timeline

AUTOCORRELATION_LAGS = range(28, 57)
DEMAND_PERCENTILES = (50, 75, 90, 95, 99)
SEASONAL_PERIOD_VALUES = {"dayofweek": range(7), "month": range(1, 13)}


def _aggregate_counts_and_units(daily_df: DataFrame, *by: Column | str) -> DataFrame:
    """Count (``cells``) and sum (``units``) non-null demand per group, for pooled means."""
    return daily_df.groupBy(*by).agg(
        F.count("demand").alias("cells"), total("demand").alias("units")
    )


def _conditional_count(condition: Column) -> Column:
    return total(F.when(condition, F.col("cells")))


def _conditional_mean(condition: Column) -> Column:
    return F.try_divide(
        F.sum(F.when(condition, F.col("units"))), _conditional_count(condition)
    )


def _get_event_and_baseline_days(calendar: DataFrame, history: DaySpan) -> DataFrame:
    """Return each event's days and its baseline: event-free days one week before or after."""
    days = select_calendar_days(calendar, history)
    event_names = F.array_distinct(
        F.array_compact(F.array("event_name_1", "event_name_2"))
    )
    event_days = days.select("day_no", F.explode(event_names).alias("event_name"))
    candidate_days = F.explode(F.array(F.col("day_no") - 7, F.col("day_no") + 7))
    baseline_days = event_days.select(
        candidate_days.alias("day_no"), "event_name"
    ).join(days.filter(F.array_size(event_names) == 0), "day_no", "left_semi")
    return event_days.withColumn("on_event", F.lit(True)).unionByName(
        baseline_days.distinct().withColumn("on_event", F.lit(False))
    )


def compute_event_uplift(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare each category's mean demand on event days with baseline days in adjacent weeks."""
    daily_totals = _aggregate_counts_and_units(
        explode_daily_demand(sales, ["cat_id"]), "cat_id", "day_no"
    )
    event_days = _get_event_and_baseline_days(calendar, Timeline.of(sales).history)
    is_event_day = F.col("on_event")
    return (
        daily_totals.join(F.broadcast(event_days), "day_no")
        .groupBy("event_name", "cat_id")
        .agg(
            F.count_if(is_event_day).alias("event_days"),
            _conditional_mean(is_event_day).alias("event_mean"),
            _conditional_mean(~is_event_day).alias("base_mean"),
        )
        .withColumn("uplift", F.try_divide("event_mean", "base_mean"))
    )


def compute_snap_uplift(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare mean demand on SNAP (food benefit) days with other days, by state and department."""
    group_cols = ["state_id", "dept_id"]
    daily_totals = _aggregate_counts_and_units(
        explode_daily_demand(sales, group_cols), *group_cols, "day_no"
    )
    snap_flags = (
        F.when(F.col("state_id") == state, F.col(flag))
        for state, flag in SNAP_FLAG_BY_STATE.items()
    )
    is_snap_day = F.coalesce(*snap_flags, F.lit(0)) == 1
    return (
        join_calendar(
            daily_totals, select_calendar_days(calendar, Timeline.of(sales).history)
        )
        .groupBy(group_cols)
        .agg(
            _conditional_count(is_snap_day).alias("snap_cells"),
            _conditional_count(~is_snap_day).alias("other_cells"),
            _conditional_mean(is_snap_day).alias("snap_mean"),
            _conditional_mean(~is_snap_day).alias("other_mean"),
        )
        .withColumn("uplift", F.try_divide("snap_mean", "other_mean"))
    )


def compute_seasonal_profile(sales: DataFrame) -> DataFrame:
    """Compare mean demand by weekday and by month with the overall mean, per store and category."""
    history = Timeline.of(sales).history
    group_cols = ["store_id", "cat_id"]
    period_totals = _aggregate_counts_and_units(
        explode_daily_demand(sales, group_cols),
        *group_cols,
        lookup_date_field(history, datetime.date.weekday).alias("dayofweek"),
        lookup_date_field(history, lambda date: date.month).alias("month"),
    )
    periods = constant_array(
        (
            {"cycle": cycle, "slot": value}
            for cycle, values in SEASONAL_PERIOD_VALUES.items()
            for value in values
        ),
        "struct<cycle: string, slot: int>",
    )
    row_period = F.when(F.col("cycle") == "month", F.col("month")).otherwise(
        F.col("dayofweek")
    )
    in_period = row_period == F.col("slot")
    return (
        period_totals.select("*", F.inline(periods))
        .groupBy(*group_cols, "cycle", "slot")
        .agg(
            _conditional_count(in_period).alias("cells"),
            _conditional_mean(in_period).alias("mean_demand"),
            F.try_divide(
                _conditional_mean(in_period), _conditional_mean(F.lit(True))
            ).alias("seasonal_index"),
        )
    )


def compute_demand_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = DEMAND_PERCENTILES
) -> DataFrame:
    """Compute percentiles of daily demand for each store and category.

    Demand has low cardinality, so a histogram is both exact and smaller than a quantile sketch.
    """
    group_cols = ["store_id", "cat_id"]
    daily_df = explode_daily_demand(sales, group_cols).filter(
        F.col("demand").isNotNull()
    )
    group_window = Window.partitionBy(group_cols)
    target = F.col("percent") * F.col("cells")
    upper_bound = F.col("up_to") * 100
    lower_bound = (F.col("up_to") - F.col("count")) * 100
    return (
        daily_df.groupBy(*group_cols, "demand")
        .count()
        .withColumn("up_to", F.sum("count").over(group_window.orderBy("demand")))
        .withColumn("cells", F.sum("count").over(group_window))
        .withColumn("percent", F.explode(constant_array(percentiles, "int")))
        .filter((lower_bound < target) & (target <= upper_bound))
        .select(*group_cols, "percent", "cells", "demand")
    )


def compute_demand_autocorrelation(
    sales: DataFrame, lags: Sequence[int] = AUTOCORRELATION_LAGS
) -> DataFrame:
    """Compute the Pearson autocorrelation of each series' demand at each lag (``lag_days``)."""
    autocorrelation_udf = F.arrow_udf(
        kernels.make_chunked_kernel(kernels.lagged_correlations, lags),
        "array<struct<lag_days: int, pairs: bigint, correlation: double>>",
    )
    return pack_history(sales).select(
        "id", F.inline_outer(autocorrelation_udf("demand"))
    )


def estimate_price_elasticity(
    sales: DataFrame, prices: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Estimate each item's within-store regression slope of log weekly units on log price.

    Only weeks with seven non-null days, positive sales and a positive price are included.
    """
    history = Timeline.of(sales).history
    weeks = WeekIndex.of(calendar, history)
    offsets = (
        [day - history.first for day in days] if len(days) == 7 else None
        for days in weeks.days_by_key.values()
    )
    weekly_units = F.transform(
        constant_array(offsets, "array<int>"),
        lambda day_offsets: F.aggregate(
            day_offsets, F.lit(0.0), lambda acc, offset: acc + F.get("demand", offset)
        ),
    )
    weekly_price = F.get("prices", F.col("week_no"))
    valid_price = F.when((F.col("units") > 0) & (weekly_price > 0), weekly_price)
    x, y = F.col("log_price"), F.col("log_units")
    series_stats = (
        pack_history_with_prices(sales, prices, weeks, ["item_id"])
        .select("*", F.posexplode_outer(weekly_units).alias("week_no", "units"))
        .withColumns(
            {
                "price": valid_price,
                "log_price": F.ln(valid_price),
                "log_units": F.ln("units"),
            }
        )
        .groupBy("id", "item_id")
        .agg(
            F.count("price").alias("points"),
            F.when(has_multiple_values("price"), F.regr_sxy(y, x)).alias("sxy"),
            F.when(has_multiple_values("price"), F.regr_sxx(y, x)).alias("sxx"),
        )
    )
    return series_stats.groupBy("item_id").agg(
        F.sum("points").alias("points"),
        F.count_if(F.col("points") > 0).alias("stores"),
        F.try_divide(F.sum("sxy"), F.sum("sxx")).alias("elasticity"),
    )
