import math
import statistics
from fractions import Fraction

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.operators.rolling import Rolling, lag, with_rolling
from shelfcast.sources.records import create_dataframe

DAILY_SCHEMA = "id string, day_no int, value double"
WINDOWS = {
    "today": lag("value", 0),
    "lag": lag("value", 3),
    "mean_6": Rolling("value", "mean", 6),
    "mean_37": Rolling("value", "mean", 37, 2),
    "max_67": Rolling("value", "max", 67, 1),
    "std_2": Rolling("value", "std", 2),
    "std_7": Rolling("value", "std", 7, 6),
    "skew_30": Rolling("value", "skew", 30, 1),
    "kurt_5": Rolling("value", "kurt", 5),
    "kurt_43": Rolling("value", "kurt", 43, 5),
}


def compute_window_features(
    spark, series: list[list], windows: dict[str, Rolling]
) -> pd.DataFrame:
    rows = [
        (str(n), day, value)
        for n, values in enumerate(series)
        for day, value in enumerate(values)
    ]
    result = (
        with_rolling(create_dataframe(spark, reversed(rows), DAILY_SCHEMA), windows)
        .toArrow()
        .to_pandas()
    )
    return result.sort_values(["id", "day_no"], ignore_index=True)


def compute_exact_statistic(values: list, day: int, rolling: Rolling) -> float:
    start = day - rolling.lookback
    window = values[max(start, 0) : start + rolling.days]
    if start < 0 or None in window:
        return math.nan
    n = len(window)
    mean = statistics.mean(map(Fraction, window))
    m2, m3, m4 = (
        sum((Fraction(x) - mean) ** power for x in window) / n for power in (2, 3, 4)
    )
    match rolling.statistic:
        case "mean":
            return float(mean)
        case "max":
            return max(window)
        case "std":
            return math.sqrt(m2 * n / (n - 1))
        case "skew":
            return m3 / m2**1.5 * math.sqrt(n * (n - 1)) / (n - 2) if m2 else 0
        case _:
            return (
                ((n + 1) * (m4 / m2**2 - 3) + 6.0) * (n - 1) / (n - 2) / (n - 3)
                if m2
                else -3
            )


run_strategy = st.tuples(
    st.one_of(
        st.integers(-5, 20), st.sampled_from([None, 0.1, 32766, 32767, 2**31 - 1])
    ),
    st.sampled_from([1, 1, 1, 2, 9, 45]),
)
series_strategy = st.lists(run_strategy, min_size=8, max_size=25).map(
    lambda runs: [value for value, run_length in runs for _ in range(run_length)]
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(series_strategy, min_size=2, max_size=4))
def test_rolling_statistics_match_exact_arithmetic(spark, series):
    result = compute_window_features(spark, series, WINDOWS)
    for name, rolling in WINDOWS.items():
        expected = [
            compute_exact_statistic(values, day, rolling)
            for values in series
            for day in range(len(values))
        ]
        assert result[name].tolist() == pytest.approx(
            expected, rel=1e-8, abs=1e-8, nan_ok=True
        )


def test_rolling_statistics_match_pandas(spark):
    values = [float(day * day % 7) for day in range(1, 90)]
    values[70] = None
    names = ("mean", "max", "std", "skew", "kurt")
    result = compute_window_features(
        spark, [values], {name: Rolling("value", name, 30, 28) for name in names}
    )
    expected = pd.Series(values).shift(28).rolling(30).agg(list(names))
    pd.testing.assert_frame_equal(result[list(names)], expected)


def test_constant_window_is_exact_after_outlier(spark):
    windows = {name: Rolling("value", name, 30) for name in ("std", "skew", "kurt")}
    result = compute_window_features(
        spark, [[1e15] + [price] * 30 for price in (0, 0.1, 32.99)], windows
    )
    assert (
        result.loc[result.day_no == 30, list(windows)].to_numpy().tolist()
        == [[0, 0, -3]] * 3
    )


@pytest.mark.parametrize("days", [[1, 2, 4], [1, 2, 2]])
def test_rejects_missing_or_duplicate_day(spark, days):
    df = create_dataframe(spark, [("a", day, 1.0) for day in days], DAILY_SCHEMA)
    with pytest.raises(Exception, match="series a skips or repeats a day"):
        with_rolling(df, {"lag": lag("value", 1)}).collect()


@pytest.mark.parametrize(
    "arguments", [("median", 7, 0), ("kurt", 3, 0), ("mean", 7, -1)]
)
def test_rejects_invalid_window_arguments(arguments):
    with pytest.raises(ValueError):
        Rolling("value", *arguments)
