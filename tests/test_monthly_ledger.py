"""Test that sales history is written partitioned by month without buffering rows for a sort."""

from datetime import date, timedelta

import pytest

from shelfcast.plans.updates import merge_store_reports
from shelfcast.sources.records import create_dataframe
from shelfcast.sources.versioned import VersionedTable
from shelfcast.sources.workspace import MAX_OPEN_WRITERS, create_partitioned_by_month
from tests.comparison import assert_same_rows, run_reference_sql
from tests.usage import measure_resource_usage

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture(autouse=True)
def default_writers(spark, configure):
    configure(MAX_WRITERS_CONF, "0")
    spark.conf.unset(MAX_WRITERS_CONF)


def test_merge_writes_history_without_sorting(spark, odd_dir, monkeypatch):
    original_create = VersionedTable.create
    write_usages = []

    def create_with_metrics(table, df):
        write_usages.append(
            measure_resource_usage(spark, lambda: original_create(table, df))
        )

    monkeypatch.setattr(VersionedTable, "create", create_with_metrics)
    merged_df = merge_store_reports(spark, odd_dir)
    assert [usage.stage_memory for usage in write_usages] == [0]
    assert spark.conf.get(MAX_WRITERS_CONF, None) is None
    assert_same_rows(merged_df, run_reference_sql("merge_store_reports", odd_dir))


@pytest.mark.parametrize("months", [0, 3, 3 * MAX_OPEN_WRITERS])
def test_monthly_partitioning_preserves_nulls_and_duplicates(spark, workspace, months):
    days = [date(2011, 2, 1) + timedelta(days=31 * month) for month in range(months)]
    rows = [(key, day) for key in ("a", None, "a", "") for day in days]
    rows += [("a", None)] if months else []
    table = workspace.table("table", ["key", "day"], date_column="day")
    create_partitioned_by_month(
        table, create_dataframe(spark, rows, "key string, day date")
    )
    assert sorted(map(tuple, table.read().collect()), key=repr) == sorted(
        rows, key=repr
    )
