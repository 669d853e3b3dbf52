"""Lags and rolling statistics over daily series, implemented as native window expressions.

Spark re-aggregates a sliding frame for every row, so a year-long frame costs 365 steps per row.
Instead, this module computes a 6-day partial aggregate for each row, merges five of those into a
30-day aggregate, and builds any window by merging a few lagged aggregates. All windows share one
sort and three passes, and the optimizer prunes the aggregate columns that no statistic needs.

Partial aggregates hold central moments and are merged as in Pebay (2008). Values are never
subtracted from a running total, so an outlier cannot affect precision after it leaves the window.

Partial aggregates represent missing values as NaN, which intentionally propagates through sums and
maxima and avoids null checks in the generated code. The formulas are SQL strings because a plan
contains hundreds of them, and every ``Column`` operator requires a call to the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from shelfcast.functions.arrays import quote_identifier
from shelfcast.functions.pooling import compute_rolling_windows

BLOCK_DAYS = (1, 6, 30)

_SERIES_WINDOW_SQL = "OVER (PARTITION BY id ORDER BY day_no)"
_NAN_SQL = "double('NaN')"
_CONSECUTIVE_DAY_CHECK_SQL = (
    "if(day_no != _previous_day + 1,"
    " raise_error(concat('series ', id, ' skips or repeats a day before day ', day_no)), true)"
)

# Contribution to each central moment from a block p of n days whose mean is offset by d from the
# window mean.
_BLOCK_MOMENT_TEMPLATES = {
    "m2": "{p}_m2 + {n} * {d} * {d}",
    "m3": "{p}_m3 + {d} * (3 * {p}_m2 + {n} * {d} * {d})",
    "m4": "{p}_m4 + {d} * (4 * {p}_m3 + {d} * (6 * {p}_m2 + {n} * {d} * {d}))",
}
_DAY_MOMENT_TEMPLATES = {
    "m2": "{d} * {d}",
    "m3": "{d} * {d} * {d}",
    "m4": "{d} * {d} * {d} * {d}",
}

# Treat a window as constant when its standard deviation is within the rounding error of its mean.
_ZERO_VARIANCE_TEMPLATE = "{w}_m2 * {n} - 1e-28 * {w}_sum * {w}_sum <= 0"

# Maps each statistic to its minimum window size and its formula over a window w of n days.
_STATISTIC_FORMULAS = {
    "mean": (1, "{w}_sum / {n}"),
    "max": (1, "{w}_max"),
    "std": (2, "if({constant}, 0, sqrt({w}_m2 / ({n} - 1)))"),
    "skew": (
        3,
        "if({constant}, 0, {n} * sqrt({n} - 1) / ({n} - 2) * {w}_m3 / ({w}_m2 * sqrt({w}_m2)))",
    ),
    "kurt": (
        4,
        "if({constant}, -3, ({n} - 1) / (({n} - 2) * ({n} - 3))"
        " * (({n} + 1) * ({n} * {w}_m4 / ({w}_m2 * {w}_m2) - 3) + 6))",
    ),
}


@dataclass(frozen=True)
class Rolling:
    """A statistic of ``column`` over a ``days``-day window ending ``shift`` days before each row.

    The result is null if any value in the window is missing. ``std`` is the sample standard
    deviation. ``skew`` and ``kurt`` (excess kurtosis) are bias-corrected, and are 0 and -3
    respectively for a constant window.
    """

    column: str
    statistic: str
    days: int
    shift: int = 0

    def __post_init__(self) -> None:
        if self.statistic not in _STATISTIC_FORMULAS:
            raise ValueError(
                f"{self.statistic!r} is none of {', '.join(_STATISTIC_FORMULAS)}"
            )
        min_days, _ = _STATISTIC_FORMULAS[self.statistic]
        if self.days < min_days or self.shift < 0:
            raise ValueError(
                f"{self} needs at least {min_days} days, none of them ahead"
            )

    @property
    def lookback(self) -> int:
        """The number of days from the start of the window to the current row."""
        return self.shift + self.days - 1


def lag(column: str, days: int) -> Rolling:
    """Define a lag of ``days`` days, expressed as the mean of a shifted one-day window."""
    return Rolling(column, "mean", days=1, shift=days)


class _WindowFrame(NamedTuple):
    """A window frame over a source column, with aggregates in the ``<name>_<field>`` columns."""

    source: int
    days: int
    shift: int = 0

    @property
    def name(self) -> str:
        return f"_frame_{self.source}_{self.days}_{self.shift}"

    @property
    def fields(self) -> tuple[str, ...]:
        return (
            ("sum", "max")
            if self.days == 1
            else ("sum", "max", *_BLOCK_MOMENT_TEMPLATES)
        )

    def pieces(self, block_days: Sequence[int]) -> list[_WindowFrame]:
        """Split the frame into as few blocks as possible."""
        blocks, covered_days = [], 0
        for block_size in reversed(block_days):
            while covered_days + block_size <= self.days:
                blocks.append(
                    _WindowFrame(self.source, block_size, self.shift + covered_days)
                )
                covered_days += block_size
        return blocks


def with_rolling(daily_df: DataFrame, statistics: Mapping[str, Rolling]) -> DataFrame:
    """Add each of ``statistics`` as a double column to rows keyed by ``id`` and ``day_no``.

    The job fails if any id has missing or duplicate days within its date range. Input that is
    already partitioned by ``id`` is not shuffled.
    """
    source_columns = sorted({spec.column for spec in statistics.values()})
    frames = {
        name: _WindowFrame(source_columns.index(spec.column), spec.days, spec.shift)
        for name, spec in statistics.items()
    }
    steps = [
        _build_day_summary_exprs(source_columns),
        [f"lag(day_no) {_SERIES_WINDOW_SQL} AS _previous_day"],
    ]
    computed_frames = {
        _WindowFrame(source_index, 1) for source_index in range(len(source_columns))
    }
    for level, block_size in enumerate(BLOCK_DAYS[1:], start=1):
        blocks = {
            _WindowFrame(frame.source, block_size)
            for frame in frames.values()
            if frame.days >= block_size
        }
        steps += _plan_merge_steps(blocks, BLOCK_DAYS[:level], computed_frames)
    steps += _plan_merge_steps(set(frames.values()), BLOCK_DAYS, computed_frames)

    subquery = "{days}"
    for exprs in filter(None, steps):
        subquery = f"(SELECT *, {', '.join(exprs)} FROM {subquery})"
    output_exprs = [quote_identifier(name) for name in daily_df.columns] + [
        f"nanvl({_build_statistic_expr(spec.statistic, frames[name])}, NULL) AS {quote_identifier(name)}"
        for name, spec in statistics.items()
    ]
    query = f"SELECT {', '.join(output_exprs)} FROM {subquery} WHERE {_CONSECUTIVE_DAY_CHECK_SQL}"
    return daily_df.sparkSession.sql(query, days=daily_df)


def explode_with_rolling(
    series_df: DataFrame, statistics: Mapping[str, Rolling]
) -> DataFrame:
    """Explode series into daily rows with ``day_no`` and ``statistics``, as in :func:`with_rolling`.

    Each row of ``series_df`` holds a complete series: a ``first_day`` and arrays of daily values
    starting on that day. Statistics are computed on the arrays, which avoids sorting or buffering
    daily rows.
    """
    output_fields = [
        (
            StructField(field.name, field.dataType.elementType)
            if isinstance(field.dataType, ArrayType)
            else field
        )
        for field in series_df.schema
    ]
    output_fields.append(StructField("step", IntegerType()))
    output_fields += (StructField(name, DoubleType()) for name in statistics)
    windows = {name: astuple(spec) for name, spec in statistics.items()}
    explode_batches = partial(
        compute_rolling_windows, windows=windows, block_days=BLOCK_DAYS
    )
    daily_df = series_df.mapInArrow(explode_batches, StructType(output_fields))
    return daily_df.selectExpr("*", "first_day + step AS day_no").drop(
        "first_day", "step"
    )


def _build_statistic_expr(statistic: str, frame: _WindowFrame) -> str:
    _, formula = _STATISTIC_FORMULAS[statistic]
    template_args = {"w": frame.name, "n": f"{frame.days}D"}
    return formula.format(
        constant=_ZERO_VARIANCE_TEMPLATE.format(**template_args), **template_args
    )


def _build_day_summary_exprs(source_columns: list[str]) -> list[str]:
    day_frames = {
        column: _WindowFrame(index, 1) for index, column in enumerate(source_columns)
    }
    return [
        f"coalesce(double({quote_identifier(column)}), {_NAN_SQL}) AS {frame.name}_{field}"
        for column, frame in day_frames.items()
        for field in frame.fields
    ]


def _plan_merge_steps(
    frames: set[_WindowFrame],
    block_days: Sequence[int],
    computed_frames: set[_WindowFrame],
) -> list[list[str]]:
    """Return the projections that aggregate ``frames`` from smaller blocks in one window pass.

    Updates ``computed_frames`` in place with every frame and block that the projections compute.
    """
    lag_exprs = []
    total_exprs = []
    delta_exprs = []
    moment_exprs = []
    for frame in sorted(frames - computed_frames):
        blocks = frame.pieces(block_days)
        for block in blocks:
            if block not in computed_frames:
                lag_exprs += _build_lagged_block_exprs(block)
        if len(blocks) > 1:
            total_exprs += _build_merged_total_exprs(frame, blocks)
            delta_exprs += _build_mean_delta_exprs(frame, blocks)
            moment_exprs += _build_merged_moment_exprs(frame, blocks)
        computed_frames.update([frame, *blocks])
    return [lag_exprs, total_exprs, delta_exprs, moment_exprs]


def _build_lagged_block_exprs(block: _WindowFrame) -> list[str]:
    unshifted_block = _WindowFrame(block.source, block.days)
    return [
        f"lag({unshifted_block.name}_{field}, {block.shift}, {_NAN_SQL}) {_SERIES_WINDOW_SQL}"
        f" AS {block.name}_{field}"
        for field in block.fields
    ]


def _build_merged_total_exprs(
    frame: _WindowFrame, blocks: list[_WindowFrame]
) -> list[str]:
    sum_expr = " + ".join(f"{block.name}_sum" for block in blocks)
    max_args = ", ".join(f"{block.name}_max" for block in blocks)
    return [
        f"{sum_expr} AS {frame.name}_sum",
        f"greatest({max_args}) AS {frame.name}_max",
    ]


def _build_mean_delta_exprs(
    frame: _WindowFrame, blocks: list[_WindowFrame]
) -> list[str]:
    return [
        f"{block.name}_sum * {1 / block.days!r}D - {frame.name}_sum * {1 / frame.days!r}D"
        f" AS {frame.name}_d{index}"
        for index, block in enumerate(blocks)
    ]


def _build_merged_moment_exprs(
    frame: _WindowFrame, blocks: list[_WindowFrame]
) -> list[str]:
    def build_moment_term(moment: str, index: int, block: _WindowFrame) -> str:
        template = (
            _DAY_MOMENT_TEMPLATES if block.days == 1 else _BLOCK_MOMENT_TEMPLATES
        )[moment]
        return template.format(
            p=block.name, n=f"{block.days}D", d=f"{frame.name}_d{index}"
        )

    return [
        " + ".join(
            build_moment_term(moment, *indexed_block)
            for indexed_block in enumerate(blocks)
        )
        + f" AS {frame.name}_{moment}"
        for moment in _BLOCK_MOMENT_TEMPLATES
    ]
