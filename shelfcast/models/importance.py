"""Gain and permutation feature importance for a fitted model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import MODEL_FEATURES
from shelfcast.functions.statistics import deterministic_uniform, rmse
from shelfcast.models.bins import filled
from shelfcast.models.boosting import DemandModel
from shelfcast.models.space import SEED
from shelfcast.sources.records import create_dataframe

# Values are permuted within random groups of about this size, so no task has to process all rows.
ROWS_PER_GROUP = 1000


def compute_feature_importance(model: DemandModel, holdout: DataFrame) -> DataFrame:
    """Compute gain and permutation importance per feature, with ``position`` ranked by gain.

    ``importance`` is the feature's share of the reduction in squared training error from splits,
    which also rewards overfitting. ``rmse_increase`` is the increase in RMSE when the feature is
    randomly permuted across the labelled ``holdout`` rows.
    """
    rmse_by_feature = dict(_compute_permutation_rmse(model, holdout).collect())
    gains = zip(MODEL_FEATURES, model.importances())
    rows = (
        (
            rank,
            name,
            gain,
            rmse_by_feature[name] - rmse_by_feature[None] if rmse_by_feature else None,
        )
        for rank, (name, gain) in enumerate(
            sorted(gains, key=lambda pair: -pair[1]), start=1
        )
    )
    schema = "position int, feature string, importance double, rmse_increase double"
    return create_dataframe(holdout.sparkSession, rows, schema)


def _compute_permutation_rmse(model: DemandModel, df: DataFrame) -> DataFrame:
    """Compute RMSE per permuted feature in one pass. ``swapped`` is null for the baseline."""
    num_groups = 1 + df.count() // ROWS_PER_GROUP
    group_window = Window.partitionBy(F.floor(F.col("lot") * num_groups)).orderBy(
        "lot", "id", "date"
    )
    features = F.struct(*MODEL_FEATURES)
    scorer = model.scorer()

    def score(original, permuted):
        original, permuted = (
            list(map(filled, struct.flatten())) for struct in (original, permuted)
        )
        variants = (
            [*original[:i], column, *original[i + 1 :]]
            for i, column in enumerate(permuted)
        )
        scores = np.column_stack([scorer(original), *map(scorer, variants)])
        return pa.ListArray.from_arrays(
            np.arange(len(scores) + 1) * scores.shape[1], scores.ravel()
        )

    predictions = F.arrow_udf(score, "array<double>")(features, "other")
    variants = (
        df.withColumn("lot", deterministic_uniform(SEED, "id", "date"))
        .withColumn(
            "other",
            F.coalesce(
                F.lead(features).over(group_window),
                F.first(features).over(group_window),
            ),
        )
        .select("label", predictions.alias("predictions"))
        .select(
            "label", F.posexplode_outer("predictions").alias("variant", "prediction")
        )
    )
    errors = variants.groupBy("variant").agg(rmse("prediction", "label").alias("rmse"))
    return errors.select(
        F.lit([None, *MODEL_FEATURES])[F.col("variant")].alias("swapped"), "rmse"
    )
