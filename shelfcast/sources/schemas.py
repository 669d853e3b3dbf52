"""Explicit schemas for all tables. Only the list of day columns is derived from the data."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelfcast.columns import EVENT_COLUMNS, SERIES_COLUMNS, SNAP_FLAG_COLUMNS
from shelfcast.timeline import HORIZON_DAYS, get_day_columns

STEP_COLUMNS = tuple(f"f{step}" for step in range(1, HORIZON_DAYS + 1))
FOLD_SCORE_COLUMNS = ("split0_test_score", "split1_test_score", "split2_test_score")


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


CALENDAR_SCHEMA = _schema(
    date=DateType(),
    wm_yr_wk=LongType(),
    weekday=StringType(),
    wday=IntegerType(),
    month=IntegerType(),
    year=IntegerType(),
    d=StringType(),
    **dict.fromkeys(EVENT_COLUMNS, StringType()),
    **dict.fromkeys(SNAP_FLAG_COLUMNS, IntegerType()),
)
PRICES_SCHEMA = _schema(
    store_id=StringType(),
    item_id=StringType(),
    wm_yr_wk=LongType(),
    sell_price=DoubleType(),
)
TEMPLATE_SCHEMA = _schema(id=StringType(), **dict.fromkeys(STEP_COLUMNS, IntegerType()))
REPORTS_SCHEMA = _schema(
    report_id=LongType(),
    store_id=StringType(),
    item_id=StringType(),
    sale_date=DateType(),
    units=IntegerType(),
    received_at=TimestampNTZType(),
)
PRICE_LINES_SCHEMA = _schema(
    line_id=LongType(), file_name=StringType(), line=StringType()
)
FORECASTS_SCHEMA = _schema(
    id=StringType(),
    model=StringType(),
    origin=DateType(),
    date=DateType(),
    prediction=DoubleType(),
)
TRIALS_SCHEMA = _schema(
    search_id=LongType(),
    trial=LongType(),
    params=StringType(),
    **dict.fromkeys(FOLD_SCORE_COLUMNS, DoubleType()),
    finished_at=TimestampNTZType(),
)


def build_sales_schema(header: Iterable[str]) -> StructType:
    """Build the wide sales schema using the day columns in ``header``."""
    return _schema(
        **dict.fromkeys(SERIES_COLUMNS, StringType()),
        **dict.fromkeys(get_day_columns(header), IntegerType()),
    )
