"""Join strategy selection for lookup tables: broadcast or shuffle hash."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from shelfcast.functions.arrays import quote_identifier
from shelfcast.functions.statistics import total

MAX_BROADCAST_BYTES = 32 * 2**20

# Fixed size of a field in a Spark row, excluding any variable-length data.
FIELD_BYTES = 8


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to the lookup side of a join if its measured size is small enough.

    Spark's own estimate comes from file sizes, and can be 100x too low for narrow projections of
    a wide table, for arrays and for repetitive rows. Rows are counted first, so this check never
    scans the values of a large table.
    """
    size = table.count() * FIELD_BYTES * (1 + len(table.columns))
    variable_size_expr = " + ".join(
        filter(None, map(_build_value_size_expr, table.schema))
    )
    if variable_size_expr and 0 < size <= MAX_BROADCAST_BYTES:
        size += table.agg(total(F.expr(variable_size_expr))).first()[0]
    return apply_join_hint(table, size)


def apply_join_hint(table: DataFrame, size: int) -> DataFrame:
    """Add a join hint based on a lookup table's ``size`` in bytes. Large tables use a shuffle hash
    join, where adaptive query execution splits skewed partitions."""
    return table.hint("broadcast" if size <= MAX_BROADCAST_BYTES else "shuffle_hash")


def _build_value_size_expr(field: StructField) -> str | None:
    """Return a SQL expression for a value's size in bytes, or None for fixed-length types."""
    name = quote_identifier(field.name)
    data_type = field.dataType
    if isinstance(data_type, StringType | BinaryType):
        return f"zeroifnull(octet_length({name}))"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"zeroifnull({FIELD_BYTES}L * array_size({name}))"
    return (
        None
        if isinstance(data_type, AtomicType)
        else f"zeroifnull(octet_length(to_json({name})))"
    )
