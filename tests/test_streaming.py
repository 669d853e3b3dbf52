from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from shelfcast.plans.catalogue import discover_jobs
from shelfcast.sources import schemas, versioned
from shelfcast.sources.versioned import VersionedTable
from shelfcast.streaming import reports
from shelfcast.streaming.feed import replay_as_stream
from tests.comparison import assert_same_rows, run_reference_sql
from tests.odd_tables import write_tables


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name.startswith("stream_")]
)
def test_stream_resumes_after_mid_batch_failure(
    spark, odd_dir, workspace, monkeypatch, name
):
    original_write = VersionedTable.write

    def write_then_fail(table, changes, version=None):
        original_write(table, changes, version)
        if version == 2:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(VersionedTable, "write", write_then_fail)
        discover_jobs()[name](spark, odd_dir, workspace.folder)
    assert_same_rows(
        discover_jobs()[name](spark, odd_dir, workspace.folder),
        run_reference_sql(name, odd_dir),
    )
    assert len(list(Path(workspace.folder).glob("*_checkpoint/commits/[0-9]"))) == 3


def test_resuming_with_new_files_matches_full_recompute(
    spark, odd_dir, workspace, tmp_path
):
    rows = pq.read_table(f"{odd_dir}/store_reports.parquet")
    source_dir = tmp_path / "growing"
    (source_dir / "store_reports.parquet").mkdir(parents=True)
    chunk_size = len(rows) // 3 + 1
    for start in range(0, len(rows), chunk_size):
        pq.write_table(
            rows[start : start + chunk_size],
            source_dir / f"store_reports.parquet/{start}",
        )
        demand_df = discover_jobs()["stream_current_demand"](
            spark, str(source_dir), workspace.folder
        )
        cumulative_dir = write_tables(
            {"store_reports": rows[: start + chunk_size]}, tmp_path / "so_far"
        )
        assert_same_rows(
            demand_df, run_reference_sql("stream_current_demand", cumulative_dir)
        )
    assert workspace.read("feed/*/rows").count() == len(rows)


def test_compaction_preserves_totals(odd, odd_dir, workspace, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 2)
    feed = replay_as_stream(
        odd.path("store_reports"), schemas.REPORTS_SCHEMA, workspace, batches=6
    )
    errors_df = (
        reports.track_baseline_error(feed, odd.sales(), workspace)
        .catch_up()
        .drop("squared_error")
    )
    assert_same_rows(errors_df, run_reference_sql("stream_baseline_error", odd_dir))


def test_current_demand_uses_no_state_store_and_one_file_per_month(
    spark, odd_dir, workspace, monkeypatch
):
    original_write = VersionedTable.write
    run_stream = discover_jobs()["stream_current_demand"]

    def fail_after_all_writes(table, changes, version=None):
        original_write(table, changes, version)
        if version == 2 and table.path.endswith("_seen"):
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(VersionedTable, "write", fail_after_all_writes)
        run_stream(spark, odd_dir, workspace.folder)
    demand_df = run_stream(spark, odd_dir, workspace.folder)
    assert_same_rows(demand_df, run_reference_sql("stream_current_demand", odd_dir))
    workspace_dir = Path(workspace.folder)
    assert not list(workspace_dir.glob("*_checkpoint/state/*"))
    file_counts = Counter(
        file.parent
        for file in workspace_dir.glob("current_demand/_version=*/**/*.parquet")
    )
    assert set(file_counts.values()) == {1}
