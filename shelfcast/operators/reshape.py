"""Reshape sales from wide format (one column per day) to long format (one row per day).

The intermediate format is the *segment*: a row with a series' ``id``, a ``first_day`` and the
``demand`` of consecutive days as an array. Joins and shuffles run on segments, where a day takes
four bytes, and days are exploded into rows only in the task that consumes them. A series is never
longer than the calendar, so it always fits in one row, however many series a store or item has.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_COLUMNS
from shelfcast.functions.arrays import constant_array
from shelfcast.functions.statistics import total
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.session import get_shuffle_partitions
from shelfcast.timeline import DaySpan, Timeline, get_day_columns

# Reading a row across thousands of column vectors causes a CPU cache miss on every value. Reading
# columns in bands is about twice as fast, and splits each row group across several tasks.
MAX_BAND_WIDTH = 480


def build_product_dimension(sales: DataFrame) -> DataFrame:
    """Select each series' id and hierarchy columns, without reading any day columns."""
    return sales.select(*SERIES_COLUMNS)


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose ``id`` is in ``ids``. A size check evaluates ``ids`` first, so materialize
    it if it is expensive to compute."""
    return df.join(broadcast_if_small(ids.select("id")), "id", "left_semi")


def split_into_column_bands(
    df: DataFrame,
    value_exprs: Sequence[str],
    keep_cols: Sequence[str] = (),
    first_position: int = 0,
    max_width: int = MAX_BAND_WIDTH,
) -> DataFrame:
    """Split each row's SQL expressions ``value_exprs`` into ``band`` arrays of nearly equal width.

    ``start`` is the position of a band's first value, counted from ``first_position``.
    """
    if not value_exprs:
        raise ValueError("the table has none of the columns asked for")
    width = math.ceil(len(value_exprs) / math.ceil(len(value_exprs) / max_width))
    bands = (
        df.selectExpr(
            *keep_cols,
            f"{first_position + start} AS start",
            f"array({', '.join(value_exprs[start : start + width])}) AS band",
        )
        for start in range(0, len(value_exprs), width)
    )
    return reduce(DataFrame.union, bands)


def unpivot(
    df: DataFrame, value_exprs: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the SQL expressions ``value_exprs`` into rows of ``position`` and ``value``.

    ``DataFrame.unpivot`` generates a projection for each column, which is ten times slower with
    thousands of columns.
    """
    # Bands are never empty. posexplode_outer stops the optimizer from inferring a non-empty
    # filter, which would build each array a second time.
    exploded_df = split_into_column_bands(df, value_exprs, keep_cols).selectExpr(
        "*", "posexplode_outer(band)"
    )
    return exploded_df.selectExpr(*keep_cols, "start + pos AS position", "col AS value")


def build_history_segments(
    sales: DataFrame,
    keep_cols: Sequence[str] = ("id",),
    days: DaySpan | None = None,
    max_days: int = MAX_BAND_WIDTH,
) -> DataFrame:
    """Build history segments, optionally limited to ``days``. Other day columns are not read."""
    history = Timeline.of(sales).history
    days = history if days is None else days & history
    bands = split_into_column_bands(sales, days.labels, keep_cols, days.first, max_days)
    return bands.selectExpr(
        *keep_cols, "start AS first_day", "CAST(band AS array<int>) AS demand"
    )


def repartition_by_series(df: DataFrame) -> DataFrame:
    """Repartition by ``id`` so that later joins, windows and groupings by series need no shuffle.

    The partition count is explicit because adaptive query execution would size partitions by the
    bytes of the packed segments rather than by the rows they explode into.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), "id")


def merge_series_segments(*segments: DataFrame) -> DataFrame:
    """Merge each series' adjacent segments into a single segment, in one shuffle."""
    combined_df = repartition_by_series(reduce(DataFrame.unionByName, segments))
    group_cols = [
        name for name in combined_df.columns if name not in ("first_day", "demand")
    ]
    ordered_segments = F.sort_array(F.collect_list(F.struct("first_day", "demand")))
    return combined_df.groupBy(group_cols).agg(
        F.min("first_day").alias("first_day"),
        F.flatten(ordered_segments["demand"]).alias("demand"),
    )


def pack_history(
    sales: DataFrame, keep_cols: Sequence[str] = ("id",), days: DaySpan | None = None
) -> DataFrame:
    """Pack each series' history into a single segment, optionally limited to ``days``."""
    return merge_series_segments(build_history_segments(sales, keep_cols, days))


def explode_days(segments: DataFrame) -> DataFrame:
    """Explode each segment into one row per day, with its ``day_no`` and ``demand``."""
    keep_cols = [
        name for name in segments.columns if name not in ("first_day", "demand")
    ]
    exploded_df = segments.selectExpr("*", "posexplode_outer(demand)")
    return exploded_df.selectExpr(
        *keep_cols, "first_day + pos AS day_no", "col AS demand"
    )


def explode_daily_demand(
    sales: DataFrame, keep_cols: Sequence[str], days: DaySpan | None = None
) -> DataFrame:
    """Explode sales into one row per series and history day, without a shuffle."""
    return explode_days(build_history_segments(sales, keep_cols, days))


def melt_sales(
    sales: DataFrame, keep_cols: Sequence[str] = SERIES_COLUMNS
) -> DataFrame:
    """Unpivot sales into one row per series and day column, with the column's name as ``day``.

    Zeros and nulls are preserved, and the day columns need not be consecutive.
    """
    day_cols = get_day_columns(sales.columns)
    day = constant_array(day_cols, "string")[F.col("position")]
    demand = F.col("value").cast("int")
    return unpivot(sales, day_cols, keep_cols).select(
        *keep_cols, day.alias("day"), demand.alias("demand")
    )


def sum_units_sold(sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the ``units`` sold per group over the full history, ignoring nulls."""
    return (
        explode_daily_demand(sales, by).groupBy(*by).agg(total("demand").alias("units"))
    )
