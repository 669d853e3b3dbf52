import re

from shelfcast.operators import accuracy
from shelfcast.plans.forecasts import blend_forecasts
from tests.comparison import assert_same_rows, run_reference_sql


def test_blend_partition_count_scales_with_forecast_count(
    spark, odd, odd_dir, monkeypatch, capsys
):
    monkeypatch.setattr(
        accuracy, "FORECASTS_PER_PARTITION", odd.forecasts().count() // 20
    )
    blended_df = blend_forecasts(spark, odd_dir)
    blended_df.explain()
    (n_partitions,) = re.findall(
        r"Exchange hashpartitioning\(.*?(\d+)\)", capsys.readouterr().out
    )
    assert int(n_partitions) >= 20
    assert_same_rows(blended_df, run_reference_sql("blend_forecasts", odd_dir))
