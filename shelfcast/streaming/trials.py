"""A streaming status table built from the trial log of running hyperparameter searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import TRIAL_KEY
from shelfcast.models.trials import mean_score
from shelfcast.sources.workspace import Workspace
from shelfcast.streaming.feed import StreamingTableWriter
from shelfcast.streaming.totals import upsert_aggregates


def _merge_statuses(statuses: DataFrame) -> DataFrame:
    best = F.min(
        F.when(F.col("best_rmse").isNotNull(), F.struct("best_rmse", "best_trial"))
    )
    return statuses.groupBy("search_id").agg(
        F.sum("trials").alias("trials"),
        F.sum("failed").alias("failed"),
        F.max("last_trial").alias("last_trial"),
        F.max_by("last_rmse", "last_trial").alias("last_rmse"),
        best["best_trial"].alias("best_trial"),
        best["best_rmse"].alias("best_rmse"),
    )


def track_search_status(feed: DataFrame, workspace: Workspace) -> StreamingTableWriter:
    """Track each search's total and failed trial counts, and its latest and best results."""
    table = workspace.table("search_status", ["search_id"])
    trial, rmse = F.col("trial"), -mean_score()
    trial_statuses = feed.dropDuplicates(list(TRIAL_KEY)).select(
        "search_id",
        F.lit(1).alias("trials"),
        rmse.isNull().cast("int").alias("failed"),
        trial.alias("last_trial"),
        rmse.alias("last_rmse"),
        F.when(rmse.isNotNull(), trial).alias("best_trial"),
        rmse.alias("best_rmse"),
    )
    return StreamingTableWriter(
        trial_statuses,
        lambda batch, version: upsert_aggregates(
            table, batch, _merge_statuses, version
        ),
        table,
    )
