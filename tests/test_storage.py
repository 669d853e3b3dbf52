import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfcast.sources import versioned
from shelfcast.sources.records import create_dataframe
from shelfcast.sources.workspace import Workspace, get_shared_dir


def pairs(spark, **values):
    return create_dataframe(spark, values.items(), "key string, value int")


def get_scanned_versions(table) -> set[int]:
    return {
        int(re.search(r"_version=(\d+)", file)[1]) for file in table.read().inputFiles()
    }


def with_failing_column(df):
    return df.withColumn("value", F.raise_error("stopped").cast("int"))


def test_write_upserts_by_key(spark, workspace):
    table = workspace.table("table", ["key"])
    table.create(pairs(spark, a=1, b=1, c=1))
    table.write(pairs(spark, b=2, d=2))
    snapshot_df = table.read()
    table.write(pairs(spark, b=None, c=3))
    reopened = workspace.table("table", ["key"])
    assert sorted(reopened.read().collect()) == [
        ("a", 1),
        ("b", None),
        ("c", 3),
        ("d", 2),
    ]
    assert sorted(snapshot_df.collect()) == [("a", 1), ("b", 2), ("c", 1), ("d", 2)]
    assert reopened.lookup(pairs(spark, c=0, x=0)).collect() == [("c", 3)]
    assert reopened.lookup(pairs(spark, b=0)).collect() == [("b", None)]


def test_write_skips_already_committed_version(spark, workspace):
    table = workspace.table("table")
    for value in (1, 2):
        table.write(pairs(spark, a=value), version=5)
    table.write(pairs(spark, a=3), version=6)
    assert sorted(table.read().collect()) == [("a", 1), ("a", 3)]


def test_failed_write_leaves_table_unchanged(spark, workspace):
    table = workspace.table("table", ["key"])
    table.create(pairs(spark, a=1))
    with pytest.raises(Exception, match="stopped"):
        table.write(with_failing_column(pairs(spark, a=2)))
    table.write(pairs(spark, a=3))
    (success_marker,) = Path(table.path).glob("*1/*/_SUCCESS")
    success_marker.unlink()
    assert table.read().collect() == [("a", 1)]
    table.write(pairs(spark, a=4))
    assert table.read().collect() == [("a", 4)]


def test_change_sets_are_compacted(spark, workspace, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 2)
    table = workspace.table("table", ["key"])
    for value, key in enumerate("bcdef"):
        table.write(pairs(spark, a=value, **{key: value}))
    assert dict(table.read().collect()) == {
        "a": 4,
        "b": 0,
        "c": 1,
        "d": 2,
        "e": 3,
        "f": 4,
    }
    assert len(get_scanned_versions(table)) <= 3


def test_compaction_bounds_live_versions_without_rewriting_large_base(spark, workspace):
    table = workspace.table("table")
    table.create(spark.range(100, 50_000, numPartitions=1))
    for value in range(50):
        table.write(spark.range(value, value + 1, numPartitions=1))
    reopened = workspace.table("table")
    assert sorted(
        row.id for row in reopened.read().filter("id < 100").collect()
    ) == list(range(50))
    assert len(get_scanned_versions(reopened)) <= versioned.MAX_CHANGE_SETS + 1
    assert 0 in get_scanned_versions(reopened)


def test_single_day_merge_prunes_other_month_partitions(spark, workspace):
    table = workspace.table("table", ["day"], date_column="day")
    daily_df = spark.range(366, numPartitions=1).selectExpr(
        "DATE'2016-01-01' + int(id) AS day", "id"
    )
    table.create(daily_df)
    march_partition = 5 * 12 + 2
    # Corrupt the other months' files so that reading any of them fails the test.
    for file in Path(table.path).glob("*/*/_month=*/*.parquet"):
        if file.parent.name != f"_month={march_partition}":
            file.write_bytes(b"spoiled")
    single_day_df = daily_df.filter("day = DATE'2016-03-05'")
    table.write(table.lookup(single_day_df).withColumn("id", -F.col("id")))
    assert [row.id for row in table.lookup(single_day_df).collect()] == [-64]


def test_date_partitioned_table_can_start_empty_and_accept_extreme_dates(
    spark, workspace
):
    rows = [(date(year, 1, 1), year) for year in (1900, 2016, 9000, 9999)]
    df = create_dataframe(spark, rows, "day date, value int")
    workspace.table("table", ["day"], date_column="day").create(df.limit(0))
    table = workspace.table("table", ["day"], date_column="day")
    assert table.read().collect() == table.lookup(df).collect() == []
    table.write(df)
    assert sorted(table.read().collect()) == rows
    assert len(list(Path(table.path).glob("*/*/_month=*"))) == 3


def test_stage_reruns_after_failure_and_is_skipped_after_success(spark, workspace):
    with pytest.raises(Exception, match="stopped"):
        workspace.stage_table("stage", lambda: with_failing_column(pairs(spark, a=1)))
    assert workspace.stage_table("stage", lambda: pairs(spark, a=2)).collect() == [
        ("a", 2)
    ]
    assert workspace.stage_table("stage", lambda: pairs(spark, a=3)).collect() == [
        ("a", 2)
    ]


def test_stored_table_is_never_overwritten(spark, workspace):
    workspace.store("table", pairs(spark, a=1))
    assert workspace.store("table", pairs(spark, a=2)).collect() == [("a", 1)]


def test_rejects_resume_with_different_arguments(workspace):
    workspace.claim("inputs", 100)
    workspace.claim("inputs", 100)
    with pytest.raises(ValueError, match="holds a run of"):
        workspace.claim("inputs", 50)


def test_workspace_defaults_to_unique_path_under_shared_dir(spark):
    first_dir = Workspace(spark).folder
    second_dir = Workspace(spark).folder
    assert first_dir != second_dir
    assert second_dir.startswith(get_shared_dir(spark))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
