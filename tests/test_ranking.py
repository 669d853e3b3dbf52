import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.operators.ranking import group_sum, running_min, running_sum, with_rank
from shelfcast.sources.records import create_dataframe
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("by", [[], ["group"]])
def test_range_partitioned_ranks_match_single_window(spark, configure, by):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    groups = ["large"] * 6 + ["a", "z", None]
    df = create_dataframe(
        spark,
        [
            (n, rng.choice(groups), rng.randrange(90), rng.choice([None, -3, 1, n]))
            for n in range(600)
        ],
        "number int, group string, score int, value bigint",
    )
    order, value = [F.desc("score")], F.col("value")
    window = Window.partitionBy(*by).orderBy(*order)
    expected = df.withColumns(
        {
            "rank": F.rank().over(window).cast("bigint"),
            "sum": F.sum(value).over(window),
            "low": F.min(value).over(window),
            "all": F.sum(value).over(Window.partitionBy(*by)),
        }
    )
    aggregates = {
        "sum": running_sum(value),
        "low": running_min(value),
        "all": group_sum(value),
    }
    assert_same_rows(with_rank(df, by, order, **aggregates), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        with_rank(create_dataframe(spark, [], "score int"), [], ["score"]).collect()
        == []
    )
