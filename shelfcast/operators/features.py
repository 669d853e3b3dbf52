"""Model features: encoded labels, rolling demand and price statistics, and date parts."""

from collections.abc import Container, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    DATE_PART_COLUMNS,
    EVENT_COLUMNS,
    HIERARCHY_COLUMNS,
    STORE_ITEM_KEY,
    PANEL_COLUMNS,
)
from shelfcast.functions.days import date_parts, day_number_to_date, date_to_day_number
from shelfcast.operators.calendar import (
    WeekIndex,
    join_calendar,
    select_calendar_days,
    fill_missing_events,
)
from shelfcast.operators.encoding import encode_labels
from shelfcast.operators.horizon import (
    join_product_dimension,
    build_null_segments,
    build_horizon_segments,
    get_timeline_part,
)
from shelfcast.operators.prices import (
    lookup_price,
    explode_days_with_prices,
    build_weekly_price_arrays,
)
from shelfcast.operators.reshape import (
    build_history_segments,
    merge_series_segments,
    build_product_dimension,
)
from shelfcast.operators.rolling import Rolling, lag, explode_with_rolling, with_rolling
from shelfcast.sources.tables import Inputs
from shelfcast.timeline import DaySpan

# Shift demand windows by this many days so the full horizon can be predicted from known sales.
DEMAND_SHIFT = 28

DEMAND_LAGS = {f"lag_t{days}": lag("demand", days) for days in (28, 29, 30)}
DEMAND_WINDOWS = {
    **DEMAND_LAGS,
    "rolling_mean_t7": Rolling("demand", "mean", 7, DEMAND_SHIFT),
    "rolling_std_t7": Rolling("demand", "std", 7, DEMAND_SHIFT),
    "rolling_mean_t30": Rolling("demand", "mean", 30, DEMAND_SHIFT),
    "rolling_mean_t90": Rolling("demand", "mean", 90, DEMAND_SHIFT),
    "rolling_mean_t180": Rolling("demand", "mean", 180, DEMAND_SHIFT),
    "rolling_std_t30": Rolling("demand", "std", 30, DEMAND_SHIFT),
    "rolling_skew_t30": Rolling("demand", "skew", 30, DEMAND_SHIFT),
    "rolling_kurt_t30": Rolling("demand", "kurt", 30, DEMAND_SHIFT),
}
PRICE_WINDOWS = {
    "lag_price_t1": lag("sell_price", 1),
    "rolling_price_max_t365": Rolling("sell_price", "max", 365, shift=1),
    "rolling_price_std_t7": Rolling("sell_price", "std", 7),
    "rolling_price_std_t30": Rolling("sell_price", "std", 30),
}
WINDOWS = DEMAND_WINDOWS | PRICE_WINDOWS
PRICE_MAX_WINDOWS = {
    name: window for name, window in PRICE_WINDOWS.items() if window.statistic == "max"
}

# Maps each price change feature to its base price window. A positive change is a price drop.
PRICE_CHANGE_BASES = {
    "price_change_t1": "lag_price_t1",
    "price_change_t365": "rolling_price_max_t365",
}

DEMAND_FEATURES = tuple(DEMAND_WINDOWS)
DEMAND_MEAN_FEATURES = (
    "rolling_mean_t7",
    "rolling_mean_t30",
    "rolling_mean_t90",
    "rolling_mean_t180",
)
DEMAND_MOMENT_FEATURES = (
    "rolling_std_t7",
    "rolling_std_t30",
    "rolling_skew_t30",
    "rolling_kurt_t30",
)
PRICE_VOLATILITY_FEATURES = ("rolling_price_std_t7", "rolling_price_std_t30")
WINDOW_FEATURES = (*DEMAND_FEATURES, *PRICE_CHANGE_BASES, *PRICE_VOLATILITY_FEATURES)
FEATURE_TABLE_COLUMNS = (*PANEL_COLUMNS, *WINDOW_FEATURES, *DATE_PART_COLUMNS)


def _get_required_windows(feature_names: Iterable[str]) -> dict[str, Rolling]:
    window_names = (PRICE_CHANGE_BASES.get(name, name) for name in feature_names)
    return {name: WINDOWS[name] for name in window_names}


def extend_span_for_lookback(
    days: DaySpan, feature_names: Iterable[str] = WINDOW_FEATURES
) -> DaySpan:
    """Extend ``days`` backwards by the longest lookback the features require."""
    return days.with_lookback(
        max(window.lookback for window in _get_required_windows(feature_names).values())
    )


def validate_horizon(horizon_days: int) -> None:
    """Reject a horizon longer than the shortest demand lag, as features would read placeholders."""
    min_shift = min(window.shift for window in DEMAND_WINDOWS.values())
    if horizon_days > min_shift:
        raise ValueError(
            f"a horizon of {horizon_days} days exceeds the {min_shift}-day demand lag"
        )


def with_window_features(
    days: DataFrame,
    feature_names: Sequence[str] = WINDOW_FEATURES,
    given: Container[str] = (),
) -> DataFrame:
    """Add the named features to rows with ``id``, ``day_no``, and ``demand`` or ``sell_price``.
    ``given`` names the precomputed window columns already present in the input."""
    windows = {
        name: window
        for name, window in _get_required_windows(feature_names).items()
        if name not in given
    }
    price_changes = {
        name: F.try_divide(F.col(base_col) - F.col("sell_price"), base_col)
        for name, base_col in PRICE_CHANGE_BASES.items()
        if name in feature_names
    }
    windowed_df = with_rolling(days, windows) if windows else days
    new_cols = (name for name in feature_names if name not in given)
    return windowed_df.withColumns(price_changes).select(*days.columns, *new_cols)


def compute_features_by_date(
    days: DataFrame,
    feature_names: Sequence[str],
    first_day: int = 1,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute features by ``id`` and ``date``. Rows before ``first_day`` are lookback only."""
    return (
        with_window_features(days, feature_names)
        .filter(F.col("day_no") >= first_day)
        .select(
            "id", day_number_to_date("day_no").alias("date"), *keep_cols, *feature_names
        )
    )


def _compute_features_with_windows(
    segments: DataFrame, weeks: WeekIndex, days: DaySpan
) -> DataFrame:
    """Explode segments with prices into daily rows, with window features valid for ``days``.
    The 365-day max price has the longest lookback, so deriving it from weekly prices saves rows.
    """
    max_windows = PRICE_MAX_WINDOWS if weeks.are_unbroken else {}
    required_span = extend_span_for_lookback(days, WINDOWS.keys() - max_windows.keys())
    daily_df = explode_days_with_prices(segments, weeks, max_windows).filter(
        F.col("day_no") >= required_span.first
    )
    return with_window_features(daily_df, given=max_windows)


def _compute_features_from_arrays(segments: DataFrame, weeks: WeekIndex) -> DataFrame:
    """Explode segments with prices into all their daily rows, with window features. Windows are
    computed on the arrays before exploding, to avoid sorting and buffering years of daily rows.
    """
    daily_prices = F.transform(
        "demand", lambda _, offset: lookup_price(F.col("first_day") + offset, weeks)
    )
    daily_df = explode_with_rolling(
        segments.withColumn("sell_price", daily_prices).drop("prices"), WINDOWS
    )
    return with_window_features(daily_df, given=WINDOWS)


def build_series_features(
    segments: DataFrame,
    inputs: Inputs,
    label_dictionary: DataFrame,
    days: DaySpan,
    by_series: bool = False,
) -> DataFrame:
    """Build feature rows for ``days`` from one segment per id, each ending on ``days.last``.

    Labels are encoded once per series and once per day, before the calendar join. Windows reuse
    the existing partitioning of the segments.
    """
    timeline = inputs.timeline
    validate_horizon(timeline.horizon_days)
    weeks = WeekIndex.of(
        inputs.calendar,
        extend_span_for_lookback(days) & DaySpan(timeline.history.first, days.last),
    )
    join_key = F.struct(*STORE_ITEM_KEY).alias("listing")
    product_dim = build_product_dimension(inputs.sales).select("*", join_key)
    prices = build_weekly_price_arrays(inputs.prices, weeks).hint("shuffle_hash")
    product_dim = encode_labels(product_dim, label_dictionary, HIERARCHY_COLUMNS).join(
        prices,
        [F.col("listing")[name] == prices[name] for name in STORE_ITEM_KEY],
        "left",
    )
    segments = join_product_dimension(
        segments,
        product_dim.drop("listing", *(prices[name] for name in STORE_ITEM_KEY)),
    )
    use_arrays = days.first == timeline.history.first and not by_series
    features_df = (
        _compute_features_from_arrays(segments, weeks)
        if use_arrays
        else _compute_features_with_windows(segments, weeks, days)
    )

    calendar = encode_labels(
        fill_missing_events(select_calendar_days(inputs.calendar, days)),
        label_dictionary,
        EVENT_COLUMNS,
    )
    calendar = calendar.withColumns(
        {"part": get_timeline_part(timeline), **date_parts("date")}
    )
    features_df = join_calendar(
        features_df.filter(F.col("day_no") >= days.first), calendar
    )
    return features_df.select(*FEATURE_TABLE_COLUMNS)


def build_feature_table(
    inputs: Inputs,
    label_dictionary: DataFrame,
    first_day: int = 1,
    horizon_ids: DataFrame | None = None,
    by_series: bool = False,
) -> DataFrame:
    """Build the feature table from ``first_day`` on, reading only the history its windows need.

    If ``horizon_ids`` is set, horizon rows are generated for those ids instead of the template's.
    ``by_series`` may be slower to compute, but lets a later grouping by ``id`` avoid a shuffle.
    """
    timeline = inputs.timeline
    days = timeline.panel & DaySpan(first_day, timeline.panel.last)
    if horizon_ids is None:
        horizon_segments = build_horizon_segments(inputs.template, timeline.horizon)
    else:
        horizon_segments = build_null_segments(horizon_ids, timeline.horizon)
    segments = merge_series_segments(
        build_history_segments(inputs.sales, days=extend_span_for_lookback(days)),
        horizon_segments,
    )
    return build_series_features(segments, inputs, label_dictionary, days, by_series)


def build_panel_features(panel: DataFrame, label_dictionary: DataFrame) -> DataFrame:
    """Build the feature table from a stored or edited panel. This shuffles the daily rows, so
    prefer :func:`build_feature_table` when the wide sales table is available."""
    encoded_df = encode_labels(
        fill_missing_events(panel),
        label_dictionary,
        (*HIERARCHY_COLUMNS, *EVENT_COLUMNS),
    )
    features_df = with_window_features(
        encoded_df.withColumn("day_no", date_to_day_number("date"))
    )
    return features_df.withColumns(date_parts("date")).select(*FEATURE_TABLE_COLUMNS)
