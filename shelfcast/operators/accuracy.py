"""Forecast accuracy against actual sales. A run is one model's forecasts from one origin."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import RUN_KEY, SERIES_COLUMNS
from shelfcast.functions.days import date_to_day_number
from shelfcast.functions.statistics import rmse, root_mean_square
from shelfcast.operators.hierarchy import LEVEL_COLUMNS, aggregate_all_levels
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.operators.ranking import top_n_per_group
from shelfcast.operators.reshape import build_history_segments
from shelfcast.session import compute_num_partitions
from shelfcast.timeline import HORIZON_DAYS, DaySpan, Timeline

NUM_WORST_SERIES = 10

# Target number of forecast rows for each task to group and sort.
FORECASTS_PER_PARTITION = 250_000


def join_actuals(
    forecasts: DataFrame, sales: DataFrame, lookback: int = 0
) -> DataFrame:
    """Deduplicate forecasts and add hierarchy columns, ``demand`` and ``error`` where available.

    ``earlier_demand`` is the demand ``lookback`` days earlier. Only the required day columns are
    read, and sales stay at one row per series. The result is partitioned by ``id``, with the
    partition count scaled to the number of forecasts, so per-series work needs no further shuffle.
    """
    history = Timeline.of(sales).history
    day = date_to_day_number("date")
    clamped_day = F.greatest(F.least(day, F.lit(history.last)), F.lit(history.first))
    first_day, last_day, row_count = forecasts.agg(
        F.min(clamped_day), F.max(clamped_day), F.count("*")
    ).first()
    num_partitions = compute_num_partitions(
        forecasts.sparkSession, row_count, FORECASTS_PER_PARTITION
    )
    span = (
        DaySpan(first_day or history.last, last_day or history.last).with_lookback(
            lookback
        )
        & history
    )
    actuals = build_history_segments(sales, SERIES_COLUMNS, span, max_days=len(span))

    def get_demand(day_no: Column) -> Column:
        return F.get("demand", day_no - span.first)

    return (
        forecasts.repartition(num_partitions, "id")
        .distinct()
        .join(broadcast_if_small(actuals), "id", "left")
        .withColumns(
            {"demand": get_demand(day), "earlier_demand": get_demand(day - lookback)}
        )
        .withColumn("error", F.col("prediction") - F.col("demand"))
        .drop("first_day")
    )


def match_forecasts_to_actuals(
    forecasts: DataFrame, sales: DataFrame, lookback: int = 0
) -> DataFrame:
    """Return the rows of :func:`join_actuals` where both prediction and demand are non-null."""
    return join_actuals(forecasts, sales, lookback).filter(F.col("error").isNotNull())


def compute_run_errors(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute RMSE, MAE and bias for each run, including runs with no matching actuals."""
    error = F.col("error")
    return (
        join_actuals(forecasts, sales)
        .groupBy(*RUN_KEY)
        .agg(
            F.count(error).alias("pairs"),
            root_mean_square(error).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error).alias("bias"),
        )
    )


def compute_errors_by_step(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute model and naive (lagged by one horizon) RMSE by model, category and forecast step."""
    return (
        match_forecasts_to_actuals(forecasts, sales, lookback=HORIZON_DAYS)
        .withColumn("step", F.datediff("date", "origin"))
        .filter(
            F.col("step").between(1, HORIZON_DAYS) & F.col("earlier_demand").isNotNull()
        )
        .groupBy("model", "cat_id", "step")
        .agg(
            F.count("*").alias("pairs"),
            rmse("prediction", "demand").alias("rmse"),
            rmse("earlier_demand", "demand").alias("naive_rmse"),
        )
    )


def aggregate_store_daily_forecast(pairs: DataFrame) -> DataFrame:
    """Sum forecast and actual units over the same series by run, store and date."""
    return (
        pairs.groupBy(*RUN_KEY, "store_id", "date")
        .agg(
            F.count("*").alias("series"),
            F.sum("prediction").alias("forecast_units"),
            F.sum("demand").alias("actual_units"),
        )
        .withColumn("ratio", F.try_divide("forecast_units", "actual_units"))
    )


def find_worst_series(pairs: DataFrame, count: int = NUM_WORST_SERIES) -> DataFrame:
    """Return the ``count`` series with the highest RMSE for each model and store."""
    series_errors = pairs.groupBy("model", "store_id", "id").agg(
        F.count("*").alias("pairs"), rmse("prediction", "demand").alias("rmse")
    )
    # Round so that floating-point summation order does not break ties between equal errors.
    worst_series = top_n_per_group(
        series_errors, ["model", "store_id"], [F.round("rmse", 10).desc(), "id"], count
    )
    return worst_series.select("model", "store_id", "position", "id", "pairs", "rmse")


def aggregate_hierarchy_totals(pairs: DataFrame) -> DataFrame:
    """Sum ``error`` and ``demand`` by run, date and group at every hierarchy level."""
    sum_exprs = (F.sum(name).alias(name) for name in ("error", "demand"))
    return aggregate_all_levels(pairs, [*RUN_KEY, "date"], *sum_exprs)


def compute_hierarchy_errors(pairs: DataFrame) -> DataFrame:
    """Compute RMSE per run and hierarchy level, absolute and relative to mean demand per cell."""
    rmse_expr = root_mean_square(F.col("error"))
    return (
        aggregate_hierarchy_totals(pairs)
        .groupBy(*RUN_KEY, *LEVEL_COLUMNS)
        .agg(
            F.count("*").alias("cells"),
            rmse_expr.alias("rmse"),
            F.try_divide(rmse_expr, F.avg("demand")).alias("relative_rmse"),
        )
    )
