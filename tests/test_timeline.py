from datetime import date

import pytest

from shelfcast.functions.days import date_parts
from shelfcast.operators.features import validate_horizon
from shelfcast.sources.records import create_dataframe
from shelfcast.timeline import (
    DaySpan,
    Timeline,
    get_day_columns,
    date_to_day,
    build_expanding_folds,
)


def test_spans_are_relative_to_last_sales_day():
    timeline = Timeline(DaySpan(1, 1913))
    assert timeline.training.dates == (date(2015, 3, 27), date(2016, 3, 27))
    assert timeline.validation.dates == (date(2016, 3, 28), date(2016, 4, 24))
    assert timeline.horizon.dates == (date(2016, 4, 25), date(2016, 5, 22))
    assert timeline.second_horizon.dates == (date(2016, 5, 23), date(2016, 6, 19))
    extended_timeline = Timeline(DaySpan(1, date_to_day(date(2016, 5, 22))))
    assert extended_timeline.training.dates == (date(2015, 4, 24), date(2016, 4, 24))


def test_train_span_precedes_test_span_in_each_fold():
    assert [
        (fold.train, fold.test) for fold in build_expanding_folds(DaySpan(1519, 1885))
    ] == [
        (DaySpan(1519, 1612), DaySpan(1613, 1703)),
        (DaySpan(1519, 1703), DaySpan(1704, 1794)),
        (DaySpan(1519, 1794), DaySpan(1795, 1885)),
    ]
    with pytest.raises(ValueError, match="cannot cut 3 days"):
        build_expanding_folds(DaySpan(1, 3))


def test_day_columns_are_sorted_numerically():
    assert get_day_columns(["d_10", "id", "d_9", "d_x", "sold_1"]) == ["d_9", "d_10"]


def test_error_lists_missing_day_columns(spark):
    with pytest.raises(ValueError, match="lacks the day columns d_2, d_3"):
        Timeline.of(create_dataframe(spark, [], "id string, d_1 int, d_4 int"))


def test_rejects_horizon_exceeding_shortest_lag():
    validate_horizon(28)
    with pytest.raises(ValueError, match="exceeds the 28-day demand lag"):
        validate_horizon(29)


def test_date_parts_use_calendar_year_with_iso_week(spark):
    dates_df = create_dataframe(
        spark, [("2012-12-31",), ("2016-01-01",)], "date string"
    )
    parts = dates_df.select(*date_parts("date").values()).collect()
    assert parts == [(2012, 12, 1, 31, 0), (2016, 1, 53, 1, 4)]
