"""Helpers for array columns that hold the daily values of a series."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def columns_to_array(names: Iterable[str]) -> Column:
    """Combine columns into an array, using a single JVM call regardless of the column count."""
    return F.expr(f"array({', '.join(map(quote_identifier, names))})")


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a constant lookup array as a single plan node instead of one node per value."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def evaluate_once(expression: Column | str) -> Column:
    """Wrap an expensive expression in a single-row generator so that the optimizer cannot inline
    it into the lambdas and filters that reference it."""
    return F.explode_outer(F.array(expression))


def array_sum(values: Column | str) -> Column:
    """Sum an integer array as a bigint, ignoring null elements."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(values, zero, lambda acc, x: acc + F.coalesce(x, F.lit(0)))
