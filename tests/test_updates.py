import pytest
from shelfcast.operators.reshape import melt_sales
from shelfcast.plans import updates
from shelfcast.plans.catalogue import discover_jobs
from shelfcast.sources.schemas import build_sales_schema
from tests.comparison import assert_same_rows, run_reference_sql


@pytest.mark.parametrize(
    "name",
    [
        "upsert_prices",
        "merge_store_reports",
        "refresh_demand_features",
        "extend_label_dictionary",
    ],
)
def test_update_jobs_are_idempotent(spark, odd_dir, workspace, name):
    discover_jobs()[name](spark, odd_dir, workspace.folder)
    assert_same_rows(
        discover_jobs()[name](spark, odd_dir, workspace.folder),
        run_reference_sql(name, odd_dir),
    )


@pytest.mark.parametrize(
    ("name", "table", "key", "statuses"),
    [
        ("ingest_price_files", "quarantined_lines", ["line_id"], "status = 'bad'"),
        (
            "parse_trial_params",
            "quarantined_trials",
            ["search_id", "trial"],
            "status != 'ok'",
        ),
        (
            "validate_store_reports",
            "quarantined_reports",
            ["report_id", "status"],
            "status NOT IN ('current', 'superseded')",
        ),
    ],
)
def test_invalid_rows_are_quarantined(
    spark, odd_dir, workspace, name, table, key, statuses
):
    result_df = discover_jobs()[name](spark, odd_dir, workspace.folder)
    assert_same_rows(
        workspace.read(table).select(key), result_df.filter(statuses).select(key)
    )
