"""Evaluate fitted models on holdout days."""

import logging
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from shelfcast.columns import MODEL_FEATURES
from shelfcast.models import per_store
from shelfcast.timeline import DaySpan, day_to_date
from tests.odd_tables import write_tables

TRAINING = DaySpan(1519, 1885)
HOLDOUT = DaySpan(1886, 1913)
HORIZON = DaySpan(1914, 1941)
SECOND_HORIZON = DaySpan(1942, 1969)


def read_demand(data_dir: str, days: DaySpan) -> pd.DataFrame:
    columns = ["id", *days.labels]
    return pd.read_parquet(f"{data_dir}/sales_wide.parquet", columns=columns).set_index(
        "id"
    )


def rmse(errors) -> float:
    return np.sqrt(np.nanmean(np.square(errors)))


def mean_baseline_rmse(data_dir: str) -> float:
    return rmse(
        read_demand(data_dir, HOLDOUT) - np.nanmean(read_demand(data_dir, TRAINING))
    )


def template_ids(data_dir: str, split: str) -> list[str]:
    ids = pd.read_parquet(f"{data_dir}/forecast_template.parquet").id
    return sorted(ids[ids.str.contains(split)])


def assert_complete_output(
    output_pdf: pd.DataFrame, value_col: str, ids, days: DaySpan
) -> None:
    expected = [
        (series_id, day_to_date(day)) for series_id in sorted(ids) for day in days
    ]
    assert sorted(zip(output_pdf.id, output_pdf.date)) == expected
    assert np.isfinite(output_pdf[value_col]).all()


def assert_close_to_actuals(forecast: pd.Series, actual: pd.Series) -> None:
    forecast = forecast.rename(
        lambda series_id: series_id.replace("_evaluation", "_validation")
    )
    aligned_pdf = pd.concat({"forecast": forecast, "actual": actual}, axis=1).dropna()
    assert aligned_pdf.forecast.corr(aligned_pdf.actual) > 0.8
    assert 1 / 1.5 < aligned_pdf.forecast.sum() / aligned_pdf.actual.sum() < 1.5


def write_modified_sales(data_dir: str, output_dir: Path, mutate) -> str:
    tables = {
        path.stem: pq.read_table(path) for path in Path(data_dir).glob("*.parquet")
    }
    wide_pdf = tables["sales_wide"].to_pandas()
    mutate(wide_pdf)
    tables["sales_wide"] = pa.Table.from_pandas(
        wide_pdf[::-1], tables["sales_wide"].schema, False
    )
    return write_tables(tables, output_dir)


def test_store_models_recover_known_coefficients(spark):
    rng = np.random.default_rng(0)
    train_pdf = pd.DataFrame(rng.normal(size=(900, 33)), columns=MODEL_FEATURES)
    train_pdf = train_pdf.assign(store_id=rng.choice([0.0, 1.0], 900), year=2015.0)
    train_pdf["label"] = 3 + np.where(
        train_pdf.store_id, 2 * train_pdf.lag_t28, -train_pdf.sell_price
    )
    train_df = spark.createDataFrame(pa.Table.from_pandas(train_pdf)).repartition(4)
    models = per_store.fit_store_models(train_df, penalty=1e-10)
    predictions_pdf = per_store.predict_by_store(train_df, models).toPandas()
    np.testing.assert_allclose(
        predictions_pdf.prediction, predictions_pdf.label, atol=1e-6
    )
