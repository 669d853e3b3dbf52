"""Test jobs that have no SQL equivalent against brute-force references or error bounds."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from shelfcast.models import space
from shelfcast.models.baselines import SMOOTHING_ALPHAS
from shelfcast.operators import series
from shelfcast.plans import baselines, sales
from shelfcast.plans.catalogue import discover_jobs
from tests.comparison import assert_same_rows


def make_skewed_sales(spark, n_series: int):
    """Generate three days of sales with two thirds of the series in one store."""
    return spark.range(n_series).selectExpr(
        "concat('series_', id) AS id",
        "concat('item_', id div 3 * 2 + id % 3 % 2) AS item_id",
        "'dept' AS dept_id",
        "'cat' AS cat_id",
        "if(id % 3 = 2, 'small', 'large') AS store_id",
        "'CA' AS state_id",
        "1 AS d_3",
        "int(id % 5) - 1 AS d_4",
        "0 AS d_5",
    )


def reference_exponential_smoothing(demand: list[float]) -> tuple:
    non_null = [value for value in demand if not math.isnan(value)]
    observations = next(
        (non_null[day:] for day, value in enumerate(non_null) if value > 0), []
    )
    if not observations:
        return 0, None, 0, None
    fits = []
    for alpha in SMOOTHING_ALPHAS:
        level, sse = observations[0], 0
        for observation in observations[1:]:
            sse += (observation - level) ** 2
            level += alpha * (observation - level)
        fits.append((sse, alpha, level))
    sse, alpha, level = min(fits)
    n_errors = len(observations) - 1
    return (
        len(observations),
        alpha,
        level,
        math.sqrt(sse / n_errors) if n_errors else None,
    )


def test_exponential_smoothing_matches_reference(spark, odd_dir):
    wide_pdf = (
        pd.read_parquet(f"{odd_dir}/sales_wide.parquet")
        .set_index("id")
        .filter(regex=r"^d_")
    )
    fits = {
        row.id: row[1:]
        for row in baselines.smoothing_forecast(spark, odd_dir).collect()
    }
    assert fits == {
        series_id: pytest.approx(reference_exponential_smoothing(list(demand)))
        for series_id, demand in wide_pdf.iterrows()
    }


def test_sample_has_exact_stratum_sizes_and_full_histories(
    spark, odd, odd_dir, workspace
):
    sample_pdf = sales.sample_series(
        spark, odd_dir, workspace.folder, share=Fraction(1, 2)
    ).toPandas()
    wide_pdf = pd.read_parquet(f"{odd_dir}/sales_wide.parquet").set_index("id")
    stratum_sizes = wide_pdf.groupby(["store_id", "cat_id"]).size()
    assert (
        sample_pdf.groupby(["store_id", "cat_id"])
        .size()
        .equals((stratum_sizes + 1) // 2)
    )
    assert sample_pdf.weight.sum() == pytest.approx(len(wide_pdf))
    assert (
        sample_pdf.units.tolist()
        == wide_pdf.filter(regex=r"^d_").sum(axis=1)[sample_pdf.id].tolist()
    )
    sales_df = odd.sales()
    assert_same_rows(
        workspace.read("sales_wide.parquet"), sales_df[sales_df.id.isin(*sample_pdf.id)]
    )


def test_sample_depends_only_on_seed_and_stratum(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    wide_df = make_skewed_sales(spark, 3001)
    sample_df = series.draw_stratified_sample(wide_df).where("store_id = 'large'")
    assert sorted(row.draw for row in sample_df.collect()) == list(range(1, 202))
    assert_same_rows(
        series.draw_stratified_sample(
            wide_df.where("store_id = 'large'").repartition(3)
        ),
        sample_df,
    )
    assert (
        series.draw_stratified_sample(wide_df, seed=1).join(sample_df, "id").count()
        < 50
    )


def test_candidates_are_sampled_independently_from_priors(spark):
    searches_df = spark.range(30).toDF("search_id")
    candidates_df = space.sample_candidates(searches_df.union(searches_df))
    values = (
        candidates_df.toPandas()
        .pivot(index=["search_id", "candidate"], columns="setting")
        .value
    )
    assert values.shape == (3000, 14)
    for name, low, high, prior in space.SEARCH_SPACE:
        samples = values[name]
        assert samples.between(low, high).all()
        if prior == space.INTEGER:
            assert (samples % 1 == 0).all()
            cdf = (samples - low + 1) / (high - low + 1)
        elif prior == space.LOG_UNIFORM:
            cdf = np.log(samples / low) / np.log(high / low)
        else:
            cdf = (samples - low) / (high - low)
        assert (
            samples.rank(method="max", pct=True) - cdf
        ).abs().max() < 2.5 / math.sqrt(3000)
    assert np.abs(values.rank().corr() - np.eye(14)).max(axis=None) < 5 / math.sqrt(
        3000
    )
    single_search_df = space.sample_candidates(searches_df.where("search_id = 7"))
    assert_same_rows(single_search_df, candidates_df.where("search_id = 7"))


def test_samples_100_candidates_per_logged_search(spark, odd_dir):
    candidates_pdf = discover_jobs()["sample_candidates"](spark, odd_dir).toPandas()
    assert candidates_pdf.search_id.value_counts().to_dict() == dict.fromkeys(
        [2, 3, 4, 5, 9], 100 * 14
    )
    assert not candidates_pdf.duplicated(["search_id", "candidate", "setting"]).any()
    assert set(candidates_pdf.candidate) == set(range(100))
