"""Tests for the rolling maximum price computed from weekly prices, using synthetic data."""

import math

from pyspark.sql import functions as F

from shelfcast.operators import encoding, features
from shelfcast.operators.calendar import WeekIndex
from shelfcast.operators.prices import explode_days_with_prices
from shelfcast.operators.rolling import Rolling, with_rolling
from shelfcast.sources.workspace import checkpoint
from shelfcast.timeline import DaySpan


def test_rolling_max_from_weekly_prices_matches_daily_window(spark):
    weeks = WeekIndex(
        DaySpan(3, 58),
        {week: list(DaySpan(3 + 7 * week, 9 + 7 * week)) for week in range(8)},
    )
    prices = [9.0, 2.0, 1.0, 3.0, 7.0, 0.0, -1.0, 4.0]
    edge_cases = [
        [*prices[:3], value, *prices[4:]] for value in (None, math.nan, math.inf)
    ]
    series = [
        (f"{index} from {first_day}", first_day, [0] * (62 - first_day), series_prices)
        for index, series_prices in enumerate(
            [prices, prices[:5], [], None, *edge_cases]
        )
        for first_day in (1, 20)
    ]
    schema = "id string, first_day int, demand array<int>, prices array<double>"
    window = Rolling("sell_price", "max", 16, shift=1)
    daily_df = explode_days_with_prices(
        spark.createDataFrame(series, schema), weeks, {"weekly": window}
    )
    rows = with_rolling(daily_df, {"daily": window}).collect()
    assert [row.weekly for row in rows] == [row.daily for row in rows]
    assert {row.weekly for row in rows} == {None, 3, 4, 7, 9, math.inf}


def test_detects_non_contiguous_weeks():
    assert WeekIndex(DaySpan(1, 4), {7: [1, 2, 3], 5: [4]}).are_unbroken
    assert not WeekIndex(DaySpan(1, 4), {7: [1, 2, 4], 5: [3]}).are_unbroken


def test_daily_rows_are_limited_to_demand_window_lookback(odd, monkeypatch):
    first_days = []

    def with_rolling_spy(days, windows):
        first_days.extend(days.agg(F.min("day_no")).first())
        return with_rolling(days, windows)

    monkeypatch.setattr(features, "with_rolling", with_rolling_spy)
    inputs = odd.inputs()
    features.build_feature_table(
        inputs, checkpoint(encoding.build_label_dictionary(inputs)), first_day=1914
    )
    assert first_days == [1914 - 28 - 179]
