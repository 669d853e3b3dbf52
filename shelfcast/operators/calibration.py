"""Forecast blending and prediction intervals based on each model's past errors per series.

Both operators take the output of :func:`shelfcast.operators.accuracy.join_actuals` and avoid
leakage by using only errors available at the forecast origin. The number of forecasts per series
and model is bounded by the calendar, so each group fits in one task regardless of series count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import RUN_KEY
from shelfcast.functions.arrays import evaluate_once
from shelfcast.timeline import HORIZON_DAYS

# Demand within this tolerance of an interval bound counts as covered.
BOUND_TOLERANCE = 1e-9


def _first_available_origin() -> Column:
    """Return the earliest origin after the forecast's own at which its actual is available."""
    return F.greatest(F.date_add("origin", 1), "date")


def blend(forecasts: DataFrame) -> DataFrame:
    """Blend the available ``models`` into one prediction per origin, id and horizon date.

    If every model has past errors, predictions are ``weighted`` by inverse historical MSE, and any
    models with zero MSE split the full weight equally. Otherwise the unweighted mean is used.
    """
    # Emit two events per row: the forecast at its origin, and its error once that is available.
    forecast_event = F.col("origin"), F.col("prediction"), F.lit(None)
    error_event = (
        _first_available_origin(),
        F.lit(None),
        F.col("error") * F.col("error"),
    )
    event_schema = "struct<time date, prediction double, squared double>"
    events = F.array(
        *(
            F.struct(*event).cast(event_schema)
            for event in (forecast_event, error_event)
        )
    )
    expanding_window = Window.partitionBy("id", "model").orderBy("time")

    past_mse = F.col("past_error")
    prediction = F.col("prediction")
    is_weighted = F.count(past_mse) == F.count("*")
    weighted_mean = F.coalesce(
        F.avg(F.when(past_mse == 0, prediction)),
        F.sum(F.try_divide(prediction, past_mse))
        / F.sum(F.try_divide(F.lit(1), past_mse)),
    )
    return (
        forecasts.filter(prediction.isNotNull())
        .select("id", *RUN_KEY, "date", F.inline(events))
        .withColumn("past_error", F.avg("squared").over(expanding_window))
        .filter(
            prediction.isNotNull()
            & F.datediff("date", "origin").between(1, HORIZON_DAYS)
        )
        .groupBy("origin", "id", "date")
        .agg(
            F.count("*").alias("models"),
            is_weighted.alias("weighted"),
            F.when(is_weighted, weighted_mean)
            .otherwise(F.avg(prediction))
            .alias("prediction"),
        )
    )


def compute_prediction_intervals(
    forecasts: DataFrame, lower_pct: int, upper_pct: int
) -> DataFrame:
    """Compute intervals from percentiles of the ``past_pairs`` residuals per model and id, and flag
    whether they ``covered`` the demand. Bounds are null when there are no past residuals.
    """
    if not 0 <= lower_pct <= upper_pct <= 100:
        raise ValueError("the percentiles must rise within 0 to 100")
    daily_forecast = F.struct("date", "prediction", "demand")
    residual = F.struct(
        (-F.col("error")).alias("size"), _first_available_origin().alias("known_from")
    )
    runs = (
        forecasts.filter(F.col("prediction").isNotNull())
        .groupBy(*RUN_KEY, "id")
        .agg(
            F.collect_list(daily_forecast).alias("days"),
            F.collect_list(F.when(F.col("error").isNotNull(), residual)).alias(
                "residuals"
            ),
        )
        .groupBy("model", "id")
        .agg(
            F.collect_list(F.struct("origin", "days")).alias("runs"),
            F.sort_array(F.flatten(F.collect_list("residuals"))).alias("residuals"),
        )
        .select("model", "id", "residuals", F.inline("runs"))
    )
    past_residuals = F.filter(
        "residuals", lambda residual: residual["known_from"] <= F.col("origin")
    )
    num_residuals = F.array_size("past")

    def get_percentile(pct: int) -> Column:
        return F.get(
            "past",
            F.greatest(F.ceil(pct * num_residuals / 100), F.lit(1)).cast("int") - 1,
        )

    margins = runs.withColumn(
        "past", evaluate_once(past_residuals["size"])
    ).withColumns(
        {
            "past_pairs": num_residuals.cast("bigint"),
            "below": get_percentile(lower_pct),
            "above": get_percentile(upper_pct),
        }
    )
    lower_bound = F.col("prediction") + F.col("below")
    upper_bound = F.col("prediction") + F.col("above")
    return margins.select("*", F.inline("days")).select(
        *RUN_KEY,
        "id",
        "date",
        "prediction",
        "past_pairs",
        lower_bound.alias("lower_bound"),
        upper_bound.alias("upper_bound"),
        "demand",
        F.col("demand")
        .between(lower_bound - BOUND_TOLERANCE, upper_bound + BOUND_TOLERANCE)
        .alias("covered"),
    )
