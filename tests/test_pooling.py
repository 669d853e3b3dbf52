"""Tests for array-based rolling statistics over full series, using synthetic data."""

import math

import numpy as np

from shelfcast.operators import encoding, features
from shelfcast.operators.rolling import Rolling, explode_with_rolling, with_rolling
from shelfcast.sources.workspace import checkpoint


def make_synthetic_series(index: int, num_days: int) -> tuple:
    rng = np.random.default_rng(index)
    demand = rng.poisson(index**2 / 20, num_days).tolist()
    prices = rng.uniform(0, 9, num_days).round(2).repeat(11)[:num_days].tolist()
    if index % 2:
        demand[num_days // 9] = (None, 2**31 - 1, -5)[index % 3]
        prices[num_days // 9] = (None, math.nan, math.inf)[index % 3]
    return f"series {index}", 1 + index, demand, prices


def test_array_statistics_exactly_match_window_statistics(spark):
    lengths = [450] * 8 + [1, 28, 450, 30, 366, 450]
    series_rows = [make_synthetic_series(*args) for args in enumerate(lengths)]
    series_rows.append(("unknown", 7, [None] * 40, [None] * 40))
    schema = "id string, first_day int, demand array<int>, sell_price array<double>"
    windows = features.WINDOWS | {"uneven": Rolling("sell_price", "kurt", 43, shift=2)}
    exploded_df = explode_with_rolling(
        spark.createDataFrame(series_rows, schema).coalesce(1), windows
    )
    daily_rows = [
        (series_id, first_day + offset, *values)
        for series_id, first_day, *arrays in series_rows
        for offset, values in enumerate(zip(*arrays))
    ]
    daily_df = spark.createDataFrame(
        daily_rows, "id string, day_no int, demand int, sell_price double"
    )
    expected = with_rolling(daily_df, windows)
    actual = exploded_df.select(expected.columns)
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))


def test_full_feature_table_does_not_sort_daily_rows(odd, capsys):
    inputs = odd.inputs()
    dictionary = checkpoint(encoding.build_label_dictionary(inputs))
    full_df = features.build_feature_table(inputs, dictionary)
    full_df.explain()
    plan = capsys.readouterr().out
    assert "Sort [" not in plan and "Window [" not in plan

    windowed_df = features.build_feature_table(inputs, dictionary, first_day=2)
    assert full_df.dtypes == windowed_df.dtypes
    checksum_exprs = "count(*)", "bit_xor(xxhash64(to_json(struct(*))))"
    overlap_df = full_df.filter(full_df.date > inputs.timeline.history.dates[0])
    assert (
        overlap_df.selectExpr(*checksum_exprs).first()
        == windowed_df.selectExpr(*checksum_exprs).first()
    )
