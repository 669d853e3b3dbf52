"""Readers for the Parquet tables in a data directory."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.sources import schemas
from shelfcast.timeline import Timeline

INPUT_TABLES = ("retail_calendar", "sell_prices", "sales_wide", "forecast_template")


class Inputs(NamedTuple):
    """The four input tables for a forecast."""

    calendar: DataFrame
    prices: DataFrame
    sales: DataFrame
    template: DataFrame

    @property
    def timeline(self) -> Timeline:
        return Timeline.of(self.sales)

    def by_table_name(self) -> dict[str, DataFrame]:
        return dict(zip(INPUT_TABLES, self))


def read_parquet(
    spark: SparkSession, *paths: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet files. Passing ``schema`` avoids the job that infers it from a file footer."""
    # The decompressor allocates a buffer of this size for every page. With thousands of columns,
    # Spark's 64 KiB default generates garbage far larger than the page data itself.
    reader = spark.read.option("io.file.buffer.size", 4096)
    return (reader if schema is None else reader.schema(schema)).parquet(*paths)


class Tables:
    """Lazy readers for ``<folder>/<table>.parquet``, which may be a file or a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def path(self, table: str) -> str:
        return f"{self._folder}/{table}.parquet"

    def paths(self, *tables: str) -> list[str]:
        """Return the paths of the given tables, defaulting to the four input tables."""
        return [self.path(table) for table in tables or INPUT_TABLES]

    def _read(self, table: str, schema: StructType | None = None) -> DataFrame:
        return read_parquet(self._spark, self.path(table), schema=schema)

    def calendar(self) -> DataFrame:
        return self._read("retail_calendar", schemas.CALENDAR_SCHEMA)

    def prices(self) -> DataFrame:
        return self._read("sell_prices", schemas.PRICES_SCHEMA)

    def sales(self) -> DataFrame:
        return self._read("sales_wide")

    def template(self) -> DataFrame:
        return self._read("forecast_template", schemas.TEMPLATE_SCHEMA)

    def reports(self) -> DataFrame:
        return self._read("store_reports", schemas.REPORTS_SCHEMA)

    def price_lines(self) -> DataFrame:
        return self._read("price_lines", schemas.PRICE_LINES_SCHEMA)

    def forecasts(self) -> DataFrame:
        return self._read("issued_forecasts", schemas.FORECASTS_SCHEMA)

    def trials(self) -> DataFrame:
        return self._read("search_trials", schemas.TRIALS_SCHEMA)

    def inputs(self) -> Inputs:
        return Inputs(self.calendar(), self.prices(), self.sales(), self.template())
