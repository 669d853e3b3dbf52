"""Ranks and running totals within groups of any size."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.workspace import checkpoint


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based ``position``.

    Spark limits each group to ``n`` rows in every map task, so large groups are not a bottleneck.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


class MergeableAggregate(NamedTuple):
    """An aggregate that can be computed by merging a group's partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    running: bool


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


def running_sum(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.sum, _null_safe_add, running=True)


def running_min(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, F.least, running=True)


def group_sum(value: Column) -> MergeableAggregate:
    return MergeableAggregate(value, F.sum, _null_safe_add, running=False)


def with_rank(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add each row's ``rank`` within its group, and the named ``aggregates``.

    Tied rows share a rank and leave a gap. A plain window would sort a whole group in one task.
    Instead, rows are range-partitioned evenly and ranked within each partition. Groups that span
    partitions are then adjusted with the partial aggregates from their other partitions.
    """
    partition_cols = {
        "_group": F.struct(*by) if by else F.lit(0),
        "_range": F.spark_partition_id(),
    }
    # Range bounds are sampled, so checkpoint to give both consumers the same partitioning.
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumns(partition_cols)
    )
    partition_window = Window.partitionBy(*partition_cols)
    running_window = partition_window.orderBy(*order_by)
    new_cols = {"rank": F.rank().over(running_window).cast("bigint")}
    for name, agg in aggregates.items():
        new_cols[name] = agg.aggregate(agg.value).over(
            running_window if agg.running else partition_window
        )

    if partitioned_df.rdd.getNumPartitions() > 1:
        aggregates["rank"] = running_sum(F.lit(1))
        partitioned_df = partitioned_df.join(
            F.broadcast(_compute_range_offsets(partitioned_df, aggregates)),
            list(partition_cols),
            "left",
        )
        new_cols = {
            name: aggregates[name].merge(local_value, F.col(f"_{name}"))
            for name, local_value in new_cols.items()
        }
    return partitioned_df.withColumns(new_cols).select(*df.columns, *new_cols)


def _compute_range_offsets(
    partitioned_df: DataFrame, aggregates: dict[str, MergeableAggregate]
) -> DataFrame:
    """Compute each aggregate's offset from the group's other range partitions, as ``_<name>``.

    Only the first and last group in a partition can span other partitions, so the result has at
    most two rows per partition.
    """
    ascending_window = Window.partitionBy("_group").orderBy("_range")
    preceding_window = ascending_window.rowsBetween(Window.unboundedPreceding, -1)
    descending_window = Window.partitionBy("_group").orderBy(F.desc("_range"))
    following_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)

    def compute_offset(name: str, agg: MergeableAggregate) -> Column:
        agg_expr = agg.aggregate(F.col(name))
        preceding_value = agg_expr.over(preceding_window)
        return (
            preceding_value
            if agg.running
            else agg.merge(preceding_value, agg_expr.over(following_window))
        )

    spans_ranges = (
        F.count("*").over(preceding_window) + F.count("*").over(following_window) > 0
    )
    return (
        partitioned_df.groupBy("_group", "_range")
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .withColumns(
            {f"_{name}": compute_offset(name, agg) for name, agg in aggregates.items()}
        )
        .withColumn("spans_ranges", spans_ranges)
        .filter("spans_ranges")
        .drop("spans_ranges", *aggregates)
    )
