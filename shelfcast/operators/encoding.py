"""Label encoding for hierarchy and event columns.

A label dictionary has the columns ``column_name``, ``label`` and ``code``. It grows with the number
of items, so codes are assigned by distributed ranking, and a column's mapping is broadcast only if
its estimated size is small enough.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import EVENT_COLUMNS, HIERARCHY_COLUMNS
from shelfcast.functions.ids import VALIDATION
from shelfcast.operators.calendar import select_calendar_days, fill_missing_events
from shelfcast.operators.horizon import (
    join_product_dimension,
    get_timeline_part,
    select_template_block,
)
from shelfcast.operators.joins import FIELD_BYTES, apply_join_hint
from shelfcast.operators.ranking import with_rank
from shelfcast.operators.reshape import build_product_dimension
from shelfcast.sources.tables import Inputs

LABEL_KEY = ("column_name", "label")


def _unpivot_labels(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    return df.unpivot(list(id_columns), list(columns), *LABEL_KEY).filter(
        F.col("label").isNotNull()
    )


def get_distinct_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct non-null values of ``columns`` as ``column_name`` and ``label`` rows."""
    return _unpivot_labels(df.select(*columns).distinct(), columns).distinct()


def assign_codes(labels: DataFrame) -> DataFrame:
    """Assign zero-based codes to distinct labels within each column, in code point order."""
    ranked = with_rank(labels, ["column_name"], ["label"])
    return ranked.withColumn("code", (F.col("rank") - 1).cast("int")).drop("rank")


def build_label_dictionary(inputs: Inputs) -> DataFrame:
    """Build the dictionary for the panel's nine label columns, with ``panel_rows`` per label.

    Each label is an attribute of a series or a day, so counts are computed at that grain without
    materializing the panel.
    """
    timeline = inputs.timeline
    product_dim = build_product_dimension(inputs.sales)
    horizon_series = join_product_dimension(
        select_template_block(inputs.template, VALIDATION).select("id"), product_dim
    )
    series = product_dim.withColumns(
        {"part": F.lit("train"), "days": F.lit(len(timeline.history))}
    )
    series = series.unionByName(
        horizon_series.withColumns(
            {"part": F.lit("test1"), "days": F.lit(len(timeline.horizon))}
        )
    )
    calendar_days = fill_missing_events(
        select_calendar_days(inputs.calendar, timeline.panel)
    )
    calendar_days = calendar_days.withColumn("part", get_timeline_part(timeline)).join(
        F.broadcast(series.groupBy("part").count()), "part"
    )
    label_counts = (
        _unpivot_labels(
            series.withColumnRenamed("days", "count"), HIERARCHY_COLUMNS, "count"
        )
        .unionByName(_unpivot_labels(calendar_days, EVENT_COLUMNS, "count"))
        .groupBy(*LABEL_KEY)
        .agg(F.sum("count").alias("panel_rows"))
    )
    return assign_codes(label_counts).select(*LABEL_KEY, "code", "panel_rows")


def assign_new_label_codes(dictionary: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign codes to distinct ``labels`` not in the dictionary, after each column's max code."""
    next_codes = dictionary.groupBy("column_name").agg(
        (F.max("code") + 1).alias("next_code")
    )
    return (
        assign_codes(labels.join(dictionary, list(LABEL_KEY), "left_anti"))
        .join(F.broadcast(next_codes), "column_name", "left")
        .select(*LABEL_KEY, (F.col("code") + F.zeroifnull("next_code")).alias("code"))
    )


def encode_labels(
    df: DataFrame, dictionary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace the labels in ``columns`` with their codes. Null and unknown labels become null."""
    return _map_via_dictionary(df, dictionary, columns, "label", "code")


def decode_labels(
    df: DataFrame, dictionary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace the codes in ``columns`` with their labels."""
    return _map_via_dictionary(df, dictionary, columns, "code", "label")


def _map_via_dictionary(
    df: DataFrame,
    dictionary: DataFrame,
    columns: Sequence[str],
    source: str,
    target: str,
) -> DataFrame:
    """Map each column, broadcasting small lookups to avoid shuffling on low-cardinality keys."""
    entry_bytes = 3 * FIELD_BYTES + F.octet_length("label")
    bytes_by_column = dict(
        dictionary.groupBy("column_name").agg(F.sum(entry_bytes)).collect()
    )
    joined = df
    for name in columns:
        lookup = dictionary.filter(F.col("column_name") == name).select(source, target)
        lookup = apply_join_hint(
            lookup.toDF(name, f"_{name}"), bytes_by_column.get(name, 0)
        )
        joined = joined.join(lookup, name, "left")
    return joined.select(
        *(
            F.col(f"_{name}").alias(name) if name in columns else name
            for name in df.columns
        )
    )
