"""Revenue-weighted root mean squared scaled error (WRMSSE) of forecasts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import HIERARCHY_COLUMNS, RUN_KEY, SERIES_COLUMNS
from shelfcast.functions.arrays import columns_to_array, constant_array
from shelfcast.functions.days import date_to_day_number
from shelfcast.functions.statistics import total
from shelfcast.operators.accuracy import (
    FORECASTS_PER_PARTITION,
    match_forecasts_to_actuals,
)
from shelfcast.operators.calendar import WeekIndex
from shelfcast.operators.hierarchy import (
    GROUP_KEY,
    LEVEL_COLUMNS,
    aggregate_all_levels,
    aggregate_item_levels,
    aggregate_upper_levels,
    repartition_by_item,
)
from shelfcast.operators.prices import lookup_price, pack_history_with_prices
from shelfcast.operators.reshape import pack_history
from shelfcast.session import compute_num_partitions
from shelfcast.timeline import DaySpan, Timeline

REVENUE_WINDOW_DAYS = 28

# History is aggregated in wide rows with this many day columns, instead of one row per day.
BLOCK_DAYS = 32

# Target number of series per task when aggregating by item.
SERIES_PER_PARTITION = 1000


def compute_weighted_scaled_error(
    forecasts: DataFrame, sales: DataFrame, prices: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute the revenue-weighted mean of group RMSSEs for each run and hierarchy level.

    Groups with constant demand up to the forecast origin have no scale and are excluded.
    """
    counts_by_origin = dict(
        forecasts.groupBy(date_to_day_number("origin")).count().collect()
    )
    origins = list(counts_by_origin)
    mse_df = _compute_group_mse(
        match_forecasts_to_actuals(forecasts, sales), sum(counts_by_origin.values())
    )
    history = Timeline.of(sales).history
    item_scales_df, upper_scales_df = (
        _compute_group_scales(blocks_df, history, origins)
        for blocks_df in _build_group_blocks(sales)
    )
    scales_df = item_scales_df.union(upper_scales_df)
    weights_df = _compute_group_revenues(sales, prices, calendar, origins)
    rmsse = F.sqrt(F.try_divide("squared_error", "scale"))
    weight = F.when(rmsse.isNotNull(), F.col("revenue"))
    return (
        mse_df.join(scales_df.hint("shuffle_hash"), [*GROUP_KEY, "origin_day"], "left")
        .join(weights_df.hint("shuffle_hash"), [*GROUP_KEY, "origin_day"], "left")
        .groupBy(*RUN_KEY, *LEVEL_COLUMNS)
        .agg(
            F.count(rmsse).alias("group_count"),
            F.try_divide(F.sum(rmsse * weight), F.sum(weight)).alias("scaled_error"),
        )
    )


def _compute_group_mse(matched_df: DataFrame, forecast_count: int) -> DataFrame:
    """Compute the mean squared error of daily totals for each run and group."""
    group_columns = [*RUN_KEY, "date"]
    error_sum = F.sum("error").alias("error")
    repartitioned_df = repartition_by_item(
        matched_df,
        compute_num_partitions(
            matched_df.sparkSession, forecast_count, FORECASTS_PER_PARTITION
        ),
    )
    mse = F.avg(F.col("error") * F.col("error")).alias("squared_error")
    item_mse_df, upper_mse_df = (
        daily_errors_df.groupBy(*RUN_KEY, *GROUP_KEY).agg(mse)
        for daily_errors_df in (
            aggregate_item_levels(repartitioned_df, group_columns, error_sum),
            aggregate_upper_levels(matched_df, group_columns, error_sum),
        )
    )
    return item_mse_df.union(upper_mse_df).withColumn(
        "origin_day", date_to_day_number("origin")
    )


def _get_block_anchor_days(history: DaySpan) -> range:
    """Return the anchor day of each block, which is the day before the block starts."""
    return range(history.first - 1, history.last, BLOCK_DAYS)


def _build_group_blocks(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build blocks of daily totals per group, where ``day_<k>`` is the total for day ``eve + k``.

    ``day_0`` repeats the previous block's last day, so first differences can be computed within a
    block. Item-level and upper-level groups are returned separately to avoid shuffling the
    item-level blocks.
    """
    history = Timeline.of(sales).history
    anchor_days = constant_array(_get_block_anchor_days(history), "int")
    offsets = range(BLOCK_DAYS + 1)
    day_exprs = [
        f"coalesce(get(demand, eve + {k - history.first}), 0) AS day_{k}"
        for k in offsets
    ]
    sum_exprs = [F.expr(f"sum(day_{k}) AS day_{k}") for k in offsets]

    def explode_blocks(df: DataFrame) -> DataFrame:
        return df.withColumn("eve", F.explode(anchor_days)).selectExpr("*", *day_exprs)

    series_df = pack_history(sales, SERIES_COLUMNS)
    num_partitions = compute_num_partitions(
        sales.sparkSession, sales.count(), SERIES_PER_PARTITION
    )
    item_blocks_df = aggregate_item_levels(
        explode_blocks(repartition_by_item(series_df, num_partitions)),
        ["eve"],
        *sum_exprs,
    )
    return item_blocks_df, aggregate_upper_levels(
        explode_blocks(series_df), ["eve"], *sum_exprs
    ).repartition(*GROUP_KEY)


def _compute_group_scales(
    blocks_df: DataFrame, history: DaySpan, origins: list[int]
) -> DataFrame:
    """Compute each group's mean squared first difference from its first non-zero day to each origin.

    Each block holds running totals over the preceding blocks, so an origin is only evaluated
    against the block that contains it.
    """
    offsets = range(1, BLOCK_DAYS + 1)
    origins_by_block = [
        [
            day
            for day in origins
            if anchor_day < min(day, history.last) <= anchor_day + BLOCK_DAYS
        ]
        for anchor_day in _get_block_anchor_days(history)
    ]
    block_index = ((F.col("eve") + 1 - history.first) / BLOCK_DAYS).cast("int")
    running_window = Window.partitionBy(*GROUP_KEY).orderBy("eve")
    block_sum_squares = F.expr(
        " + ".join(f"pow(day_{k} - day_{k - 1}, 2)" for k in offsets)
    )
    diffs = F.zip_with(
        "days", F.array_prepend("days", F.col("day_0")), lambda curr, prev: curr - prev
    )
    partial_sum_squares = F.aggregate(
        F.slice(diffs, 1, "known"), F.lit(0.0), lambda acc, diff: acc + F.pow(diff, 2)
    )
    running_aggs = {
        "earlier": F.sum("squares").over(
            running_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "opening": F.min_by("opening", "start").over(running_window),
        "start": F.min("start").over(running_window),
    }
    last_day = F.least("origin_day", F.lit(history.last))
    # The sum covers all days, so subtract the squared difference between 0 and the first sale.
    sum_squares = F.zeroifnull("earlier") + partial_sum_squares - F.pow("opening", 2)
    num_diffs = last_day - F.col("start")
    return (
        # Sort first to keep the sums below out of the aggregate's already large generated method.
        blocks_df.sortWithinPartitions(*GROUP_KEY, "eve")
        .withColumn("days", columns_to_array(f"day_{k}" for k in offsets))
        .withColumn("opening", F.get(F.array_remove("days", 0), 0))
        .withColumn("start", F.col("eve") + F.array_position("days", F.col("opening")))
        .withColumn("squares", block_sum_squares)
        .withColumns(running_aggs)
        .withColumn(
            "origin_day",
            F.explode(constant_array(origins_by_block, "array<int>")[block_index]),
        )
        .withColumn("known", last_day - F.col("eve"))
        .select(
            *GROUP_KEY,
            "origin_day",
            F.when(num_diffs > 0, sum_squares / num_diffs).alias("scale"),
        )
    )


def _compute_group_revenues(
    sales: DataFrame, prices: DataFrame, calendar: DataFrame, origins: list[int]
) -> DataFrame:
    """Compute each group's revenue over the trailing window ending on each origin."""
    history = Timeline.of(sales).history
    end_days = [min(max(day, history.first), history.last) for day in origins] or [
        history.last
    ]
    week_index = WeekIndex.of(
        calendar,
        DaySpan(min(end_days) - REVENUE_WINDOW_DAYS + 1, max(end_days)) & history,
    )

    def add_daily_revenue(acc: Column, day: Column) -> Column:
        units = F.get("demand", day - F.col("first_day"))
        return acc + F.zeroifnull(units * lookup_price(day, week_index))

    window_days = F.sequence(
        F.col("origin_day") - (REVENUE_WINDOW_DAYS - 1), "origin_day"
    )
    series_revenue_df = (
        pack_history_with_prices(sales, prices, week_index, HIERARCHY_COLUMNS)
        .withColumn("origin_day", F.explode(constant_array(origins, "int")))
        .withColumn("revenue", F.aggregate(window_days, F.lit(0.0), add_daily_revenue))
    )
    return aggregate_all_levels(
        series_revenue_df, ["origin_day"], total("revenue").alias("revenue")
    )
