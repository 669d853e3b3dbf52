"""Incremental aggregates, updated from each micro-batch's deltas without a full recompute."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.versioned import VersionedTable


def upsert_aggregates(
    table: VersionedTable,
    df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    version: int,
) -> None:
    """Aggregate ``df`` with the stored rows for the same keys and upsert the result.
    ``aggregate_fn`` reduces rows with the columns of ``df`` to one table row per key.
    """
    if table.exists():
        df = table.lookup(df).select(df.columns).union(df)
    table.write(aggregate_fn(df), version)


def update_totals_with_retractions(
    totals_table: VersionedTable,
    state_table: VersionedTable,
    changes: DataFrame,
    measures: Mapping[str, Column],
    version: int,
    derived_columns: Mapping[str, Column] | None = None,
) -> None:
    """Update the sums of ``measures`` in ``totals_table`` with the upserts in ``changes``.

    Measures must use exact numeric types. ``derived_columns`` are computed from the sums.

    ``state_table`` stores the rows included in the totals so that a replaced row's contribution
    can be retracted. It is written last, so a replay either sees the pre-batch state or finds the
    totals already committed.
    """

    def compute_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            *totals_table.key,
            *((sign * measure).alias(name) for name, measure in measures.items())
        )

    def aggregate(df: DataFrame) -> DataFrame:
        sums = df.groupBy(totals_table.key).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        return sums.withColumns(dict(derived_columns or {}))

    contributions = compute_deltas(changes, 1)
    if state_table.exists():
        current_totals = totals_table.lookup(changes).select(contributions.columns)
        contributions = contributions.union(
            compute_deltas(state_table.lookup(changes), -1)
        ).union(current_totals)
    totals_table.write(aggregate(contributions), version)
    state_table.write(changes, version)
