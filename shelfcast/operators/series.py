"""Profiling and sampling of individual series."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_COLUMNS
from shelfcast.functions.days import day_number_to_date
from shelfcast.functions.statistics import deterministic_uniform, total
from shelfcast.operators.calendar import WeekIndex
from shelfcast.operators.prices import lookup_price, pack_history_with_prices
from shelfcast.operators.ranking import group_sum, with_rank
from shelfcast.operators.reshape import (
    pack_history,
    build_product_dimension,
    explode_days,
)
from shelfcast.timeline import Timeline

MIN_ZERO_RUN_DAYS = 28
SAMPLE_FRACTION = Fraction(1, 10)
SAMPLE_SEED = 42


def _first_sale_day() -> Column:
    """Return the day number of the first positive value in ``demand``, or null if there is none."""
    position = F.array_position(F.transform("demand", lambda units: units > 0), True)
    return F.col("first_day") + F.nullifzero(position).cast("int") - 1


def profile_series(sales: DataFrame) -> DataFrame:
    """Compute each series' selling period, average demand interval and demand size variability."""
    daily_df = explode_days(
        pack_history(sales).withColumn("first_sale_day", _first_sale_day())
    )
    demand, day = F.col("demand"), F.col("day_no")
    positive_demand = F.when(demand > 0, demand)
    sale_day = F.when(demand > 0, day)
    days_on_sale = F.count(F.when(day >= F.col("first_sale_day"), demand))
    profile_df = daily_df.groupBy("id").agg(
        F.count(positive_demand).alias("selling_days"),
        total(positive_demand).alias("units"),
        day_number_to_date(F.min(sale_day)).alias("first_sale"),
        day_number_to_date(F.max(sale_day)).alias("last_sale"),
        F.try_divide(days_on_sale, F.count(positive_demand)).alias("mean_interval"),
        (F.var_pop(positive_demand) / F.pow(F.avg(positive_demand), 2)).alias(
            "size_cv2"
        ),
        F.count_if(demand.isNull()).alias("null_days"),
    )
    return profile_df.join(
        build_product_dimension(sales).hint("shuffle_hash"), "id"
    ).select(*SERIES_COLUMNS, *profile_df.columns[1:])


def find_zero_sales_runs(
    sales: DataFrame,
    prices: DataFrame,
    calendar: DataFrame,
    min_days: int = MIN_ZERO_RUN_DAYS,
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive zero-sales days after a series' first sale.

    A run with prices suggests a stockout, while a run without prices suggests a delisting.
    """
    history = Timeline.of(sales).history
    week_index = WeekIndex.of(calendar, history)
    # Runs are bounded by days with non-zero or null demand, or by the end of the history.
    nonzero_days = F.transform(
        "demand",
        lambda units, offset: F.when(~units.eqNullSafe(0), offset + history.first),
    )
    boundaries = F.array_append(F.array_compact(nonzero_days), history.last + 1)
    run_start = F.col("break_day") + 1
    run_end = F.get("breaks", F.col("break_no") + 1) - 1
    priced_days = F.filter(
        F.sequence("first", "last"),
        lambda day: lookup_price(day, week_index).isNotNull(),
    )
    return (
        pack_history_with_prices(sales, prices, week_index)
        .select(
            "id",
            "prices",
            _first_sale_day().alias("first_sale_day"),
            boundaries.alias("breaks"),
        )
        .select("*", F.posexplode_outer("breaks").alias("break_no", "break_day"))
        .filter(
            (run_start > F.col("first_sale_day"))
            & (run_end - run_start + 1 >= min_days)
        )
        .withColumns({"first": run_start, "last": run_end})
        .select(
            "id",
            day_number_to_date("first").alias("start_date"),
            day_number_to_date("last").alias("end_date"),
            (run_end - run_start + 1).alias("days"),
            F.array_size(priced_days).alias("priced_days"),
            (run_end == history.last).alias("ongoing"),
        )
    )


def draw_stratified_sample(
    sales: DataFrame, fraction: Fraction = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample exactly ``fraction`` of the series in each store and category, rounded up.

    The sample depends only on the seed and the ids. ``weight`` is the number of series that each
    sampled series represents.
    """
    stratum_columns = ["store_id", "cat_id"]
    series_df = sales.select(
        *stratum_columns, "id", deterministic_uniform(seed, "id").alias("lot")
    )
    sample_size = F.expr(
        f"(stratum_size * {fraction.numerator} - 1) div {fraction.denominator} + 1"
    )
    return (
        with_rank(
            series_df, stratum_columns, ["lot", "id"], stratum_size=group_sum(F.lit(1))
        )
        .filter(F.col("rank") <= sample_size)
        .select(
            *stratum_columns,
            F.col("rank").cast("int").alias("draw"),
            "id",
            "stratum_size",
            (F.col("stratum_size") / sample_size).alias("weight"),
        )
    )
