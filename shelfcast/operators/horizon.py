"""Forecast horizon rows, built from the ids in the submission template."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_COLUMNS
from shelfcast.functions.arrays import columns_to_array
from shelfcast.functions.days import day_label
from shelfcast.functions.ids import EVALUATION, VALIDATION, is_in_block, swap_id_suffix
from shelfcast.operators.reshape import build_product_dimension, explode_days
from shelfcast.timeline import DaySpan, Timeline


def select_template_block(template: DataFrame, block: str) -> DataFrame:
    """Select the template rows of the first (validation) or second (evaluation) horizon."""
    return template.filter(is_in_block(block))


def build_horizon_segments(
    template: DataFrame, days: DaySpan, block: str = VALIDATION
) -> DataFrame:
    """Build segments for ``days``, using a block's placeholders ``f1, f2, ...`` as demand."""
    placeholders = columns_to_array(f"f{step}" for step in range(1, len(days) + 1))
    return select_template_block(template, block).select(
        "id", F.lit(days.first).alias("first_day"), placeholders.alias("demand")
    )


def build_null_segments(ids: DataFrame, days: DaySpan) -> DataFrame:
    """Build a segment of null demand over ``days`` for each distinct ``id``."""
    null_demand = F.array_repeat(F.lit(None).cast("int"), len(days))
    segment_cols = {"first_day": F.lit(days.first), "demand": null_demand}
    return ids.select("id").distinct().withColumns(segment_cols)


def map_second_horizon_ids(template: DataFrame) -> DataFrame:
    """Map each evaluation id (``template_id``) to the ``id`` of its series."""
    return select_template_block(template, EVALUATION).select(
        F.col("id").alias("template_id"), swap_id_suffix("id").alias("id")
    )


def get_timeline_part(timeline: Timeline) -> Column:
    """Label ``day_no`` as part of the history, the first horizon or the second horizon."""
    day = F.col("day_no")
    return (
        F.when(day <= timeline.history.last, "train")
        .when(day <= timeline.horizon.last, "test1")
        .otherwise("test2")
    )


def join_product_dimension(
    segments: DataFrame, product_dim: DataFrame, on: str = "id"
) -> DataFrame:
    """Left join ``product_dim`` onto the segments; its columns are null for unmatched ids."""
    # Spark greatly underestimates the size of arrays and of narrow projections of very wide files.
    # The hint prevents a broadcast join based on such an estimate.
    return segments.join(product_dim.hint("shuffle_hash"), on, "left")


def build_horizon_rows(sales: DataFrame, template: DataFrame) -> DataFrame:
    """Build one row per template id and horizon day, with the placeholder as demand."""
    timeline = Timeline.of(sales)
    validation_segments = build_horizon_segments(template, timeline.horizon, VALIDATION)
    evaluation_segments = build_horizon_segments(
        template, timeline.second_horizon, EVALUATION
    )
    segments = validation_segments.withColumn("series_id", F.col("id")).unionByName(
        evaluation_segments.withColumn("series_id", swap_id_suffix("id"))
    )
    product_dim = build_product_dimension(sales).withColumnRenamed("id", "series_id")
    return explode_days(
        join_product_dimension(segments, product_dim, on="series_id")
    ).select(
        *SERIES_COLUMNS,
        day_label("day_no").alias("day"),
        "demand",
        get_timeline_part(timeline).alias("part"),
    )
