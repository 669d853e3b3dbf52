"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from shelfcast.operators import encoding, features, joins
from shelfcast.plans import forecasts, sales
from shelfcast.sources.workspace import checkpoint

# HotSpot does not JIT-compile methods above this bytecode size, making a stage many times slower.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def explain(capsys, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.debug.maxToStringFields", "2000")

    def get_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def feature_table(odd):
    inputs = odd.inputs()
    dictionary = encoding.build_label_dictionary(inputs)
    return features.build_feature_table(inputs, checkpoint(dictionary), first_day=1519)


def get_operators_after_explode(plan: str) -> str:
    """Return the part of the plan that runs after the demand arrays are exploded into rows."""
    return plan[: plan.index("Generate posexplode(demand")]


def get_scanned_days(plan: str) -> list[int]:
    scans = "".join(re.findall(r"FileScan parquet \[.*?\]", plan))
    return sorted(map(int, re.findall(r"\bd_(\d+)#", scans)))


def test_all_features_share_one_sort_and_no_shuffle(explain, feature_table):
    plan = get_operators_after_explode(explain(feature_table))
    assert [
        plan.count(operator) for operator in ("Exchange", "Sort [", "Window [")
    ] == [0, 1, 3]


def test_recent_features_scan_only_one_year_of_lookback(explain, feature_table):
    assert get_scanned_days(explain(feature_table)) == list(range(1519 - 365, 1914))


def test_low_cardinality_labels_are_not_shuffle_keys(explain, feature_table):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*)", explain(feature_table)
    )
    assert shuffle_keys and not re.search(
        "cat_id|dept_id|state_id", "".join(shuffle_keys)
    )


@pytest.mark.parametrize(
    ("rows", "value", "join"),
    [
        (10, "repeat('x', 10)", "BroadcastHashJoin"),
        (10, "repeat('x', 1000)", "ShuffledHashJoin"),
        (10, "sequence(1, 1000)", "ShuffledHashJoin"),
        (1000, "string(raise_error(string(id)))", "ShuffledHashJoin"),
    ],
)
def test_join_strategy_depends_on_measured_lookup_size(
    spark, explain, monkeypatch, rows, value, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 2000)
    lookup_df = joins.broadcast_if_small(
        spark.range(rows).selectExpr("id", f"{value} AS value")
    )
    assert join in explain(spark.range(5).join(lookup_df, "id"))


def test_generated_methods_stay_below_jit_limit(spark, odd_dir, explain, feature_table):
    for df in (feature_table, forecasts.weighted_scaled_error(spark, odd_dir)):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) < HUGE_METHOD_LIMIT


def test_top_n_applies_partial_limit_before_shuffle(spark, odd_dir, explain):
    for job in (sales.top_items_per_store, forecasts.worst_forecast_series):
        assert re.search(
            r"Exchange.*\n.*WindowGroupLimit.*Partial", explain(job(spark, odd_dir))
        )


def test_scaled_error_does_not_shuffle_daily_item_totals(spark, odd_dir, explain):
    plan = explain(forecasts.weighted_scaled_error(spark, odd_dir))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    daily_keys = [key for key in shuffle_keys if re.search(r"\b(date|eve)#", key)]
    assert daily_keys and not re.search(r"\b(item_id|product)#", "".join(daily_keys))
