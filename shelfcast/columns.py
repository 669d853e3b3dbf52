"""Column name groups shared across modules."""

HIERARCHY_COLUMNS = ("item_id", "dept_id", "cat_id", "store_id", "state_id")
SERIES_COLUMNS = ("id", *HIERARCHY_COLUMNS)
STORE_ITEM_KEY = ("store_id", "item_id")
PRICE_KEY = (*STORE_ITEM_KEY, "wm_yr_wk")
REPORT_KEY = (*STORE_ITEM_KEY, "sale_date")
RUN_KEY = ("model", "origin")
TRIAL_KEY = ("search_id", "trial")

EVENT_COLUMNS = ("event_name_1", "event_type_1", "event_name_2", "event_type_2")
DATE_PART_COLUMNS = ("year", "month", "week", "day", "dayofweek")

# SNAP (food assistance) flag column in the calendar table for each state.
SNAP_FLAG_BY_STATE = {"CA": "snap_ca", "TX": "snap_tx", "WI": "snap_wi"}
SNAP_FLAG_COLUMNS = tuple(SNAP_FLAG_BY_STATE.values())

PANEL_COLUMNS = (
    *SERIES_COLUMNS,
    "demand",
    "part",
    "date",
    "wm_yr_wk",
    *EVENT_COLUMNS,
    *SNAP_FLAG_COLUMNS,
    "sell_price",
)

# Price and demand features, followed by the full feature list, both in model input order.
NUMERIC_FEATURES = (
    "sell_price",
    "lag_t28",
    "lag_t29",
    "lag_t30",
    "rolling_mean_t7",
    "rolling_std_t7",
    "rolling_mean_t30",
    "rolling_mean_t90",
    "rolling_mean_t180",
    "rolling_std_t30",
    "price_change_t1",
    "price_change_t365",
    "rolling_price_std_t7",
    "rolling_price_std_t30",
    "rolling_skew_t30",
    "rolling_kurt_t30",
)
MODEL_FEATURES = (
    *HIERARCHY_COLUMNS,
    *DATE_PART_COLUMNS,
    *EVENT_COLUMNS,
    *SNAP_FLAG_COLUMNS,
    *NUMERIC_FEATURES,
)
