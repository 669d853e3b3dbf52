"""Per-store ridge regression.

A store's rows are never shuffled to a single task, regardless of its size. Each task computes
partial cross products, which are summed by store, and the model is solved from the small aggregate.
"""

from collections.abc import Callable

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import MODEL_FEATURES
from shelfcast.functions import kernels
from shelfcast.operators.features import DEMAND_LAGS, DEMAND_MEAN_FEATURES
from shelfcast.operators.joins import broadcast_if_small

RIDGE_PENALTY = 0.05

# A linear model cannot handle missing values. A missing demand-level feature is imputed with the
# first non-null feature in this list. Any other missing feature is imputed with 0.
_DEMAND_LEVEL_FEATURES = (*reversed(DEMAND_MEAN_FEATURES), *DEMAND_LAGS)


def _build_regressor_exprs() -> list[str]:
    def impute(name: str) -> str:
        fallbacks = _DEMAND_LEVEL_FEATURES if name in _DEMAND_LEVEL_FEATURES else ()
        return f"coalesce({', '.join([name, *fallbacks])}, 0D)"

    return ["1D", *map(impute, MODEL_FEATURES)]


def _aggregate_elementwise(agg_fn: Callable[[Column], Column], name: str) -> Column:
    return vector_to_array(agg_fn(array_to_vector(F.col(name)))).alias(name)


def fit_store_models(train: DataFrame, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Fit one model per ``store_id`` on labelled rows of the design matrix.

    ``coefficients`` holds the intercept and a slope for each feature; ``low`` and ``high`` hold
    each regressor's minimum and maximum in the training data.
    """
    regressors = (f"{expr} AS x{i}" for i, expr in enumerate(_build_regressor_exprs()))
    partial_stats = train.selectExpr("store_id", *regressors, "label").mapInArrow(
        kernels.cross_products,
        "store_id double, products array<double>, low array<double>, high array<double>",
    )
    ridge_udf = F.arrow_udf(
        lambda products, low, high: kernels.ridge_coefficients(
            products, low, high, penalty
        ),
        "array<double>",
    )
    store_stats = partial_stats.groupBy("store_id").agg(
        F.sum(F.col("products")[0]).cast("bigint").alias("train_rows"),
        _aggregate_elementwise(Summarizer.sum, "products"),
        _aggregate_elementwise(Summarizer.min, "low"),
        _aggregate_elementwise(Summarizer.max, "high"),
    )
    return store_stats.withColumn(
        "coefficients", ridge_udf("products", "low", "high")
    ).drop("products")


def predict_by_store(design_matrix: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``train_rows`` and ``prediction`` from each store's model, or 0 if it has no model.

    Features are clipped to their training range so a bad price cannot cause an extreme prediction.
    """
    regressors = F.expr(f"array({', '.join(_build_regressor_exprs())})")

    def compute_term(value: Column, index: Column) -> Column:
        clipped = F.least(F.greatest(value, F.get("low", index)), F.get("high", index))
        return clipped * F.get("coefficients", index)

    prediction = F.aggregate(
        F.transform(regressors, compute_term), F.lit(0.0), lambda acc, x: acc + x
    )
    return design_matrix.join(broadcast_if_small(models), "store_id", "left").select(
        *design_matrix.columns,
        F.zeroifnull("train_rows").alias("train_rows"),
        F.zeroifnull(prediction).alias("prediction"),
    )
