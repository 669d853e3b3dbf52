"""Aggregations over the twelve combinations of product level and location level."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

ALL_LABEL = "all"
PRODUCT_LEVELS = {"cat": "cat_id", "dept": "dept_id", "item": "item_id"}
LOCATION_LEVELS = {"state": "state_id", "store": "store_id"}

LEVEL_COLUMNS = ("product_level", "place_level")
GROUP_KEY = ("product_level", "product", "place_level", "place")


def _get_grouping_options(levels: Mapping[str, str]) -> list[list[str]]:
    return [[], *([column] for column in levels.values())]


def _build_group_labels(dimension: str, levels: Mapping[str, str]) -> list[Column]:
    """Build the level and member columns that identify each row of a grouping set."""
    level_cases = (
        F.when(F.grouping(column) == 0, level) for level, column in levels.items()
    )
    return [
        F.coalesce(*level_cases, F.lit(ALL_LABEL)).alias(f"{dimension}_level"),
        F.coalesce(*levels.values(), F.lit(ALL_LABEL)).alias(dimension),
    ]


def _group_by_sets(
    df: DataFrame, grouping_sets: list[list[str]], by: list[str]
) -> GroupedData:
    columns = dict.fromkeys(
        column for grouping_set in grouping_sets for column in grouping_set
    )
    return df.groupingSets(
        [[*grouping_set, *by] for grouping_set in grouping_sets], *columns, *by
    )


def _aggregate_levels(
    df: DataFrame, product_levels: Mapping[str, str], by: list[str], *measures: Column
) -> DataFrame:
    grouping_sets = [
        product + location
        for product in _get_grouping_options(product_levels)
        for location in _get_grouping_options(LOCATION_LEVELS)
    ]
    labels = _build_group_labels("product", product_levels) + _build_group_labels(
        "place", LOCATION_LEVELS
    )
    aggregated_df = _group_by_sets(df, grouping_sets, by).agg(*labels, *measures)
    return aggregated_df.drop(*product_levels.values(), *LOCATION_LEVELS.values())


def aggregate_all_levels(df: DataFrame, by: list[str], *measures: Column) -> DataFrame:
    """Aggregate by ``by`` within each group of each level combination, in one shuffle."""
    return _aggregate_levels(df, PRODUCT_LEVELS, by, *measures)


def aggregate_upper_levels(
    df: DataFrame, by: list[str], *sum_exprs: Column
) -> DataFrame:
    """Aggregate the nine combinations of :func:`aggregate_all_levels` above item level. Alias each
    of ``sum_exprs`` to its input column, since rows are pre-aggregated by department and store.
    """
    product_levels = {
        level: column for level, column in PRODUCT_LEVELS.items() if level != "item"
    }
    preaggregated_df = df.groupBy(
        *product_levels.values(), *LOCATION_LEVELS.values(), *by
    ).agg(*sum_exprs)
    return _aggregate_levels(preaggregated_df, product_levels, by, *sum_exprs)


def repartition_by_item(df: DataFrame, num_partitions: int) -> DataFrame:
    """Add the item as ``product`` and repartition by it, for :func:`aggregate_item_levels`."""
    keyed_df = df.withColumn("product", F.coalesce("item_id", F.lit(ALL_LABEL)))
    return keyed_df.repartition(num_partitions, "product")


def aggregate_item_levels(df: DataFrame, by: list[str], *measures: Column) -> DataFrame:
    """Aggregate the three item-level combinations, which have more groups than there are series.
    After :func:`repartition_by_item`, neither this nor later per-group work needs a shuffle.
    """
    members = {ALL_LABEL: F.lit(ALL_LABEL)} | {
        level: F.coalesce(column, F.lit(ALL_LABEL))
        for level, column in LOCATION_LEVELS.items()
    }
    locations = (
        F.struct(F.lit(level).alias("place_level"), member.alias("place"))
        for level, member in members.items()
    )
    exploded_df = df.select(
        "*", F.lit("item").alias("product_level"), F.inline(F.array(*locations))
    )
    return exploded_df.groupBy(*GROUP_KEY, *by).agg(*measures)


def aggregate_location_levels(
    df: DataFrame, by: list[str], *measures: Column
) -> DataFrame:
    """Aggregate by ``by`` within each store, each state and the whole chain."""
    labels = _build_group_labels("place", LOCATION_LEVELS)
    aggregated_df = _group_by_sets(df, _get_grouping_options(LOCATION_LEVELS), by).agg(
        *labels, *measures
    )
    return aggregated_df.drop(*LOCATION_LEVELS.values())
