"""Train, validation and test splits, and baseline forecast errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import MODEL_FEATURES
from shelfcast.functions.days import date_in_range, day_number_to_date
from shelfcast.functions.statistics import total
from shelfcast.operators.reshape import explode_daily_demand
from shelfcast.timeline import (
    Fold,
    DaySpan,
    Timeline,
    day_to_date,
    build_expanding_folds,
)

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


def temporal_split(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Add a ``split`` column based on ``date``, dropping rows before the training period."""
    split = (
        F.when(date_in_range("date", timeline.training), TRAIN)
        .when(date_in_range("date", timeline.validation), VALIDATION)
        .otherwise(TEST)
    )
    return df.filter(F.col("date") >= day_to_date(timeline.training.first)).withColumn(
        "split", split
    )


def convert_day_no_to_date(df: DataFrame) -> DataFrame:
    """Replace the ``day_no`` column with ``date``."""
    return df.withColumn("date", day_number_to_date("day_no")).drop("day_no")


def summarize_splits(df: DataFrame) -> DataFrame:
    """Compute the date range, row counts and total demand for each split and id."""
    return df.groupBy("split", "id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("row_count"),
        F.count("demand").alias("labelled_rows"),
        total("demand").alias("demand"),
    )


def build_design_matrix(features_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Select the ``label`` and model features as doubles, starting from the first training day.

    Rows with missing values are kept, with nulls preserved. Test rows have a null label.
    """
    return temporal_split(features_df, timeline).selectExpr(
        "id",
        "date",
        "split",
        f"if(split = '{TEST}', NULL, double(demand)) AS label",
        *(f"double({name}) AS {name}" for name in MODEL_FEATURES),
    )


def _demand_in_span(span: DaySpan) -> Column:
    return F.when(F.col("day_no").between(span.first, span.last), F.col("demand"))


def _constant_forecast_rmse(demand: Column, forecast: Column) -> Column:
    """Compute the RMSE of a constant forecast in a single pass over ``demand``."""
    return F.sqrt(F.var_pop(demand) + F.pow(F.avg(demand) - forecast, 2))


def summarize_folds(sales: DataFrame, num_folds: int = 3) -> DataFrame:
    """Compute each fold's date ranges, row counts and the RMSE of a training-mean baseline."""

    def build_fold_summary(fold: Fold) -> Column:
        train_demand = _demand_in_span(fold.train)
        test_demand = _demand_in_span(fold.test)
        date_columns = ("train_start", "train_end", "test_start", "test_end")
        dates = (*fold.train.dates, *fold.test.dates)
        return F.struct(
            F.lit(fold.number).alias("fold"),
            *(F.lit(date).alias(name) for name, date in zip(date_columns, dates)),
            F.count(train_demand).alias("train_rows"),
            F.count(test_demand).alias("test_rows"),
            F.avg(train_demand).alias("train_mean"),
            _constant_forecast_rmse(test_demand, F.avg(train_demand)).alias(
                "baseline_rmse"
            ),
        )

    training_span = Timeline.of(sales).training
    fold_summaries = F.array(
        *map(build_fold_summary, build_expanding_folds(training_span, num_folds))
    )
    return (
        explode_daily_demand(sales, [], training_span)
        .agg(fold_summaries.alias("folds"))
        .select(F.inline("folds"))
    )
