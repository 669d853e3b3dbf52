"""Calendar dimension: the only input that does not grow with the business, so safe to broadcast."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import DATE_PART_COLUMNS, EVENT_COLUMNS, SNAP_FLAG_COLUMNS
from shelfcast.functions.arrays import constant_array
from shelfcast.functions.days import (
    date_parts,
    date_in_range,
    day_number_to_date,
    date_to_day_number,
)
from shelfcast.timeline import DaySpan, day_to_date

NO_EVENT_LABEL = "unknown"


def select_calendar_days(calendar: DataFrame, span: DaySpan) -> DataFrame:
    """Select the panel's calendar columns for ``span``, keyed by ``day_no``."""
    return calendar.filter(date_in_range("date", span)).select(
        date_to_day_number("date").alias("day_no"),
        "date",
        "wm_yr_wk",
        *EVENT_COLUMNS,
        *SNAP_FLAG_COLUMNS,
    )


def join_calendar(df: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """Left join the output of :func:`select_calendar_days`. Its span bounds the broadcast size."""
    return df.join(F.broadcast(calendar_days), "day_no", "left")


def fill_missing_events(df: DataFrame, label: str = NO_EVENT_LABEL) -> DataFrame:
    return df.fillna(label, subset=list(EVENT_COLUMNS))


def build_calendar_features(calendar: DataFrame) -> DataFrame:
    """Build date-part and event features for each day, filling null event labels."""
    features = fill_missing_events(calendar).withColumns(date_parts("date"))
    return features.select("date", "d", *DATE_PART_COLUMNS, *EVENT_COLUMNS)


@dataclass(frozen=True)
class WeekIndex:
    """Index of the retail weeks that overlap a span of days.

    Week keys are opaque, so each week also gets a zero-based ``week_no`` in date order. A series'
    prices can then be stored in an array and looked up for each day without a join.
    """

    span: DaySpan
    days_by_key: dict[int, list[int]]

    @classmethod
    def of(cls, calendar: DataFrame, span: DaySpan | None = None) -> WeekIndex:
        """Build the index for ``span`` or the whole calendar, requiring exactly one row per day."""
        if span is None:
            day = date_to_day_number("date")
            span = DaySpan(*calendar.agg(F.min(day), F.max(day)).first())
        rows = sorted(
            select_calendar_days(calendar, span).select("day_no", "wm_yr_wk").collect()
        )
        rows_per_day = Counter(day for day, _ in rows)
        for day in span:
            if rows_per_day[day] != 1:
                raise ValueError(
                    f"the calendar has {rows_per_day[day]} rows for {day_to_date(day)}"
                )
        days_by_key: dict[int, list[int]] = {}
        for day, key in rows:
            days_by_key.setdefault(key, []).append(day)
        return cls(span, days_by_key)

    @property
    def are_unbroken(self) -> bool:
        """Whether every week consists of contiguous days."""
        return all(days[-1] - days[0] < len(days) for days in self.days_by_key.values())

    def number(self, df: DataFrame) -> DataFrame:
        """Add ``week_no`` by joining on ``wm_yr_wk``, dropping rows for weeks not in the index."""
        keys = constant_array(self.days_by_key, "bigint")
        single_row_df = df.sparkSession.range(0, 1, numPartitions=1)
        weeks = single_row_df.select(F.posexplode(keys).alias("week_no", "wm_yr_wk"))
        return df.join(F.broadcast(weeks), "wm_yr_wk")

    def week_no(self, day_no: Column) -> Column:
        """Return the week number for a day, or null if the day is outside the span."""
        week_no_by_day = {
            day: week_no
            for week_no, days in enumerate(self.days_by_key.values())
            for day in days
        }
        lookup_array = constant_array((week_no_by_day[day] for day in self.span), "int")
        return F.get(lookup_array, day_no - self.span.first)

    def key(self, week_no: Column) -> Column:
        return F.get(constant_array(self.days_by_key, "bigint"), week_no)

    def first_date(self, week_no: Column) -> Column:
        return day_number_to_date(
            constant_array(map(min, self.days_by_key.values()), "int")[week_no]
        )

    def last_date(self, week_no: Column) -> Column:
        return day_number_to_date(
            constant_array(map(max, self.days_by_key.values()), "int")[week_no]
        )
