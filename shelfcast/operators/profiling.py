"""Column profiling and numeric type downcasting.

A table may have thousands of columns. Instead of building an aggregate for each one, the table is
unpivoted and grouped by column, so only a few aggregate expressions are needed.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructField

from shelfcast.columns import NUMERIC_FEATURES, MODEL_FEATURES
from shelfcast.functions.arrays import constant_array, quote_identifier
from shelfcast.functions.statistics import correlation
from shelfcast.operators.reshape import unpivot

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}
FLOAT32_MAX = float(np.finfo(np.float32).max)

# The relative rank error of a decile is at most 1 / DECILE_ACCURACY.
DECILE_ACCURACY = 1000


def _lookup_by_position(values: Sequence[str]) -> Column:
    return constant_array(values, "string")[F.col("position")]


def _build_checksum_expr(field: StructField) -> str:
    function_by_type = {"string": "char_length", "date": "unix_date"}
    return f"{function_by_type.get(field.dataType.typeName(), '')}({quote_identifier(field.name)})"


def profile_table(df: DataFrame) -> DataFrame:
    """Return the table's shape, with each column's null count and checksum for load reconciliation.

    The checksum, ``total``, sums numeric values, string lengths, or dates as days since 1970-01-01.
    """
    column_count = len(df.columns)
    column_stats = (
        unpivot(df, [_build_checksum_expr(field) for field in df.schema])
        .groupBy("position")
        .agg(
            F.count("*").alias("rows"),
            F.count("value").alias("values"),
            F.sum(F.col("value").cast("double")).alias("total"),
        )
    )
    positions = df.sparkSession.range(0, column_count, numPartitions=1).selectExpr(
        "int(id) position"
    )
    return positions.join(column_stats, "position", "left").select(
        _lookup_by_position(df.columns).alias("column_name"),
        F.zeroifnull("rows").alias("row_count"),
        F.lit(column_count).alias("column_count"),
        F.zeroifnull(F.col("rows") - F.col("values")).alias("null_count"),
        "total",
    )


def compute_numeric_ranges(df: DataFrame) -> DataFrame:
    """Compute each numeric column's range and the ``narrow_type`` whose limits strictly contain it.

    A column keeps its type if it has no non-null values or cannot be downcast.
    """
    numeric_types = (IntegralType, FloatType, DoubleType)
    fields = [field for field in df.schema if isinstance(field.dataType, numeric_types)]
    ranges = (
        unpivot(df, [quote_identifier(field.name) for field in fields])
        .withColumn("value", F.col("value").cast("double"))
        .groupBy("position")
        .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    )
    positions = df.sparkSession.range(0, len(fields), numPartitions=1)
    current_type = _lookup_by_position(
        [field.dataType.simpleString() for field in fields]
    )
    return (
        positions.selectExpr("int(id) position")
        .join(ranges, "position", "left")
        .select(
            _lookup_by_position([field.name for field in fields]).alias("column_name"),
            "min_value",
            "max_value",
            _choose_narrowest_type(
                current_type, F.col("min_value"), F.col("max_value")
            ).alias("narrow_type"),
        )
    )


def _choose_narrowest_type(
    current_type: Column, min_value: Column, max_value: Column
) -> Column:
    fits_float = (min_value > -FLOAT32_MAX) & (max_value < FLOAT32_MAX)
    narrow_type = F.when(
        min_value.isNull() | current_type.isin("tinyint", "float"), current_type
    )
    narrow_type = narrow_type.when(
        current_type == "double", F.when(fits_float, "float").otherwise("double")
    )
    for type_name, bits in INTEGER_BITS.items():
        limit = 2 ** (bits - 1)
        narrow_type = narrow_type.when(
            (min_value > -limit) & (max_value < limit - 1), type_name
        )
    return narrow_type.otherwise("bigint")


def downcast_numeric_columns(
    df: DataFrame, ranges: DataFrame | None = None
) -> DataFrame:
    """Cast each numeric column to its ``narrow_type`` from :func:`compute_numeric_ranges`."""
    ranges = compute_numeric_ranges(df) if ranges is None else ranges
    casts = {
        name: f"CAST({quote_identifier(name)} AS {narrow_type}) AS {quote_identifier(name)}"
        for name, narrow_type in ranges.select("column_name", "narrow_type").collect()
    }
    return df.selectExpr(
        *(casts.get(name, quote_identifier(name)) for name in df.columns)
    )


def profile_features(feature_matrix: DataFrame) -> DataFrame:
    """Compute each feature's null count, range, mean and correlation with the label, by split."""
    value = F.col("value")
    profile = (
        unpivot(feature_matrix, MODEL_FEATURES, ["split", "label"])
        .groupBy("split", "position")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            correlation(value, F.col("label")).alias("label_correlation"),
        )
    )
    return profile.select(
        "split",
        _lookup_by_position(MODEL_FEATURES).alias("feature"),
        *profile.columns[2:],
    )


def compute_feature_deciles(
    feature_matrix: DataFrame, feature_names: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Approximate deciles 1 to 9 of each feature by split, using mergeable quantile sketches."""
    probabilities = constant_array((decile / 10 for decile in range(1, 10)), "double")
    decile_structs = (
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("value_count"),
            F.percentile_approx(name, probabilities, DECILE_ACCURACY).alias("deciles"),
        )
        for name in feature_names
    )
    return (
        feature_matrix.groupBy("split")
        .agg(F.array(*decile_structs).alias("features"))
        .select("split", F.inline("features"))
        .select("*", F.posexplode("deciles").alias("position", "value"))
        .select(
            "split",
            "feature",
            (F.col("position") + 1).alias("decile"),
            "value_count",
            "value",
        )
    )
