"""Tests for rerunning jobs in the workspace of a previous attempt."""

import shutil

import pyarrow.parquet as pq
import pytest

from shelfcast.plans.catalogue import discover_jobs
from shelfcast.sources import files
from tests.comparison import assert_same_rows, run_reference_sql


@pytest.mark.parametrize(
    ("name", "stage"),
    [
        ("ingest_price_files", "line_counts"),
        ("write_submission", "submissions"),
    ],
)
def test_failed_job_can_be_retried(spark, odd_dir, workspace, monkeypatch, name, stage):
    original_rename = files.rename

    def fail_on_stage_commit(spark, source, target):
        if target == workspace.path(stage):
            raise RuntimeError("stopped")
        original_rename(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(files, "rename", fail_on_stage_commit)
        discover_jobs()[name](spark, odd_dir, workspace.folder)
    expected = run_reference_sql(name, odd_dir)
    for _ in range(2):
        assert_same_rows(
            discover_jobs()[name](spark, odd_dir, workspace.folder), expected
        )


def test_rerun_rejects_different_job_or_changed_inputs(
    spark, odd_dir, workspace, tmp_path
):
    path = shutil.copy(f"{odd_dir}/search_trials.parquet", tmp_path)
    discover_jobs()["rank_trials"](spark, str(tmp_path), workspace.folder)
    with pytest.raises(ValueError, match="holds a run of"):
        discover_jobs()["parse_trial_params"](spark, str(tmp_path), workspace.folder)
    pq.write_table(pq.read_table(path)[1:], path)
    with pytest.raises(ValueError, match="holds a run of"):
        discover_jobs()["rank_trials"](spark, str(tmp_path), workspace.folder)
