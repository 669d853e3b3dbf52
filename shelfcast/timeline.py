"""Day numbering and the date ranges used for training, validation and forecasting."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

FIRST_DATE = date(2011, 1, 29)
HORIZON_DAYS = 28
TRAINING_DAYS = 367

_DAY_LABEL_PATTERN = re.compile(r"d_[0-9]+")


def day_to_date(day: int) -> date:
    return FIRST_DATE + timedelta(days=day - 1)


def date_to_day(calendar_date: date) -> int:
    return (calendar_date - FIRST_DATE).days + 1


def get_day_columns(columns: Iterable[str]) -> list[str]:
    """Return the column names matching ``d_<number>``, sorted by day number."""
    return sorted(filter(_DAY_LABEL_PATTERN.fullmatch, columns), key=_parse_day_number)


def _parse_day_number(label: str) -> int:
    return int(label.removeprefix("d_"))


@dataclass(frozen=True)
class DaySpan:
    """An inclusive range of day numbers. Empty when ``last < first``."""

    first: int
    last: int

    def __len__(self) -> int:
        return max(0, self.last - self.first + 1)

    def __iter__(self) -> Iterator[int]:
        return iter(range(self.first, self.last + 1))

    def __str__(self) -> str:
        return f"{day_to_date(self.first)} to {day_to_date(self.last)}"

    def __and__(self, other: DaySpan) -> DaySpan:
        return DaySpan(max(self.first, other.first), min(self.last, other.last))

    @property
    def dates(self) -> tuple[date, date]:
        """The start and end dates, both inclusive."""
        return day_to_date(self.first), day_to_date(self.last)

    @property
    def labels(self) -> list[str]:
        return [f"d_{day}" for day in self]

    def shifted(self, days: int) -> DaySpan:
        return DaySpan(self.first + days, self.last + days)

    def with_lookback(self, days: int) -> DaySpan:
        return DaySpan(self.first - days, self.last)


@dataclass(frozen=True)
class Fold:
    """A time series cross-validation fold: a training span and a later test span."""

    number: int
    train: DaySpan
    test: DaySpan


def build_expanding_folds(span: DaySpan, n_folds: int = 3) -> list[Fold]:
    """Build expanding-window cross-validation folds.

    Each fold tests on one of the last ``n_folds`` equal-sized blocks of days and trains on all
    earlier days.
    """
    test_size = len(span) // (n_folds + 1)
    if n_folds < 1 or test_size < 1:
        raise ValueError(f"cannot cut {len(span)} days into {n_folds} folds")
    test_starts = range(span.last + 1 - n_folds * test_size, span.last + 1, test_size)
    return [
        Fold(
            number,
            DaySpan(span.first, start - 1),
            DaySpan(start, start + test_size - 1),
        )
        for number, start in enumerate(test_starts)
    ]


@dataclass(frozen=True)
class Timeline:
    """The day spans of a forecasting run. They are relative to the last day of sales history,
    so they advance as day columns are added to the sales table."""

    history: DaySpan
    horizon_days: int = HORIZON_DAYS
    training_days: int = TRAINING_DAYS

    @classmethod
    def of(cls, sales: DataFrame) -> Timeline:
        """Build the timeline from a wide sales table. Its day columns must be contiguous."""
        day_columns = get_day_columns(sales.columns)
        if not day_columns:
            raise ValueError("the sales table has no day columns (d_1, d_2, ...)")
        history = DaySpan(
            _parse_day_number(day_columns[0]), _parse_day_number(day_columns[-1])
        )
        if day_columns != history.labels:
            missing = get_day_columns(set(history.labels) - set(day_columns))
            raise ValueError(
                f"the sales table lacks the day columns {', '.join(missing)}"
            )
        return cls(history)

    @property
    def horizon(self) -> DaySpan:
        return DaySpan(self.history.last + 1, self.history.last + self.horizon_days)

    @property
    def second_horizon(self) -> DaySpan:
        return self.horizon.shifted(self.horizon_days)

    @property
    def validation(self) -> DaySpan:
        return self.horizon.shifted(-self.horizon_days) & self.history

    @property
    def training(self) -> DaySpan:
        last_day = self.history.last - self.horizon_days
        return DaySpan(last_day - self.training_days + 1, last_day) & self.history

    @property
    def panel(self) -> DaySpan:
        """The span covering the sales history and the first forecast horizon."""
        return DaySpan(self.history.first, self.horizon.last)
