"""Weekly price arrays and daily price lookups for each series."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import STORE_ITEM_KEY
from shelfcast.operators.calendar import WeekIndex
from shelfcast.operators.horizon import join_product_dimension
from shelfcast.operators.reshape import (
    pack_history,
    build_product_dimension,
    explode_days,
)
from shelfcast.operators.rolling import Rolling

# Prices are first pivoted into blocks of this many weeks, using a code-generated hash aggregate
# before the shuffle. Collecting them individually would sort every price row.
BLOCK_WEEKS = 16


def build_weekly_price_arrays(prices: DataFrame, weeks: WeekIndex) -> DataFrame:
    """Build one row per store and item, with ``prices`` as an array indexed by ``week_no``.

    Identical rows are deduplicated. Conflicting prices for the same week fail the job.
    """

    def pivot_prices(agg_func: str) -> Column:
        slot_exprs = (
            f"{agg_func}(sell_price) FILTER (WHERE slot = {n})"
            for n in range(BLOCK_WEEKS)
        )
        return F.expr(f"array({', '.join(slot_exprs)})")

    conflict_message = F.format_string(
        "item %s has two prices in a week at %s", "item_id", "store_id"
    )
    max_prices = pivot_prices("max")
    block = F.when(pivot_prices("min") == max_prices, max_prices).otherwise(
        F.raise_error(conflict_message)
    )
    null_block = F.array_repeat(F.lit(None).cast("double"), BLOCK_WEEKS)
    ordered_blocks = F.transform(
        F.sequence(F.lit(0), F.array_max(F.map_keys("blocks"))),
        lambda block_no: F.coalesce(F.try_element_at("blocks", block_no), null_block),
    )
    return (
        weeks.number(prices)
        .withColumn("slot", F.col("week_no") % BLOCK_WEEKS)
        .groupBy(*STORE_ITEM_KEY, F.expr(f"week_no div {BLOCK_WEEKS} AS block_no"))
        .agg(block.alias("block"))
        .groupBy(*STORE_ITEM_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("block_no", "block"))).alias(
                "blocks"
            )
        )
        .select(*STORE_ITEM_KEY, F.flatten(ordered_blocks).alias("prices"))
    )


def build_product_prices(
    sales: DataFrame, prices: DataFrame, weeks: WeekIndex
) -> DataFrame:
    """Join :func:`build_weekly_price_arrays` onto the product dimension, null where unmatched."""
    price_arrays = build_weekly_price_arrays(prices, weeks).hint("shuffle_hash")
    return build_product_dimension(sales).join(
        price_arrays, list(STORE_ITEM_KEY), "left"
    )


def lookup_price(day_no: Column, weeks: WeekIndex) -> Column:
    """Look up a day's price in the row's ``prices``. Missing weekly prices are never imputed."""
    return F.get("prices", weeks.week_no(day_no))


def pack_history_with_prices(
    sales: DataFrame, prices: DataFrame, weeks: WeekIndex, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Build one segment per series over the span of ``weeks``, with its ``prices``."""
    product_prices = build_product_prices(sales, prices, weeks).select(
        "id", *keep_cols, "prices"
    )
    return join_product_dimension(pack_history(sales, days=weeks.span), product_prices)


def explode_days_with_prices(
    segments: DataFrame,
    weeks: WeekIndex,
    max_windows: Mapping[str, Rolling] | None = None,
) -> DataFrame:
    """Explode segments that have ``prices`` into one row per day, with its ``sell_price``.

    ``max_windows`` specifies rolling max price columns to add. They are computed from the weekly
    prices, so their lookback days need not be kept as rows. This requires contiguous weeks.
    """
    columns = {"sell_price": lookup_price(F.col("day_no"), weeks)}
    if max_windows:
        # NaN sorts above all numbers, so a missing weekly price invalidates the max, as intended.
        nan_filled_prices = F.transform(
            "prices", lambda price: F.coalesce(price, F.lit(math.nan))
        )
        segments = segments.withColumns(
            {"_marked": nan_filled_prices, "_since": F.col("first_day")}
        )
        columns |= {
            name: _rolling_max_price(window, weeks)
            for name, window in max_windows.items()
        }
    return (
        explode_days(segments).withColumns(columns).drop("prices", "_marked", "_since")
    )


def _rolling_max_price(window: Rolling, weeks: WeekIndex) -> Column:
    first_day = F.col("day_no") - window.lookback
    last_day = F.col("day_no") - window.shift
    first_week = weeks.week_no(first_day)
    last_week = weeks.week_no(last_day)
    max_price = F.array_max(
        F.slice("_marked", first_week + 1, last_week - first_week + 1)
    )
    has_full_window = (first_day >= F.col("_since")) & (
        last_week < F.array_size("_marked")
    )
    return F.when(has_full_window, F.nanvl(max_price, F.lit(None)))


def compute_price_spells(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find the maximal runs of consecutive weeks at a constant price for each store and item."""
    weeks = WeekIndex.of(calendar)
    # A spell starts or ends wherever the weekly price changes, including to or from null.
    change_points = F.filter(
        F.sequence(F.lit(0), F.array_size("prices")),
        lambda week: ~F.get("prices", week).eqNullSafe(F.get("prices", week - 1)),
    )
    start = F.col("start")
    end = F.get("edges", F.col("edge") + 1)
    return (
        build_weekly_price_arrays(prices, weeks)
        .withColumn("edges", change_points)
        .select("*", F.posexplode_outer("edges").alias("edge", "start"))
        .filter(F.get("prices", start).isNotNull())
        .select(
            *STORE_ITEM_KEY,
            weeks.first_date(start).alias("start_date"),
            weeks.last_date(end - 1).alias("end_date"),
            (end - start).alias("weeks"),
            F.get("prices", start).alias("sell_price"),
            F.get("prices", start - 1).alias("previous_price"),
        )
    )
