"""Jobs that read the trial log of previous hyperparameter searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import TRIAL_KEY
from shelfcast.concurrency import run_jobs
from shelfcast.models import parzen, space, trials
from shelfcast.sources.schemas import FOLD_SCORE_COLUMNS
from shelfcast.sources.tables import Tables
from shelfcast.sources.workspace import Workspace, checkpoint


def parse_trial_params(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the logged hyperparameters as typed columns, and quarantine invalid trials."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.for_job(
        spark, output_dir, tables.paths("search_trials"), "parsing"
    )
    raw_params_df = tables.trials().select(*TRIAL_KEY, "params").distinct()
    parsed_df = checkpoint(trials.parse_settings(raw_params_df))
    typed_df, _ = run_jobs(
        spark,
        lambda: workspace.store("typed_trials", trials.setting_columns(parsed_df)),
        lambda: workspace.store(
            "quarantined_trials",
            parsed_df.filter(F.col("status") != trials.OK).drop("settings"),
        ),
    )
    return typed_df


def rank_trials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each trial's rank within its search, with the mean and spread of its fold scores."""
    tables = Tables(spark, data_dir)
    workspace = Workspace.for_job(
        spark, output_dir, tables.paths("search_trials"), "ranking"
    )
    ranked_df = trials.rank_trials(trials.fold_scores(tables.trials()))
    return workspace.store("search_results", ranked_df.drop(*FOLD_SCORE_COLUMNS))


def shortlist_trials(
    spark: SparkSession, data_dir: str, *, max_rank: int = trials.SHORTLIST_RANK
) -> DataFrame:
    """Return each search's top-ranked trials and their hyperparameters for further review."""
    return trials.shortlist(Tables(spark, data_dir).trials(), max_rank)


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each search's best hyperparameters and their cross-validated RMSE."""
    return trials.best_trials(Tables(spark, data_dir).trials())


def search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trial's score and the running best score of its search."""
    return trials.search_progress(Tables(spark, data_dir).trials())


def parameter_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the score's sensitivity to each hyperparameter, by search."""
    return trials.parameter_sensitivity(Tables(spark, data_dir).trials())


def sample_candidates(
    spark: SparkSession, data_dir: str, *, seed: int = space.SEED
) -> DataFrame:
    """Sample 100 reproducible candidates per search from the hyperparameter priors."""
    return space.sample_candidates(Tables(spark, data_dir).trials(), seed=seed)


def propose_next_trial(
    spark: SparkSession, data_dir: str, *, seed: int = space.SEED
) -> DataFrame:
    """Propose the most promising hyperparameters for each search, based on its logged trials."""
    parsed_df = trials.parse_settings(
        Tables(spark, data_dir).trials().drop("finished_at").distinct()
    )
    proposals_df = parzen.propose_trials(trials.keep_ok_settings(parsed_df), seed=seed)
    return proposals_df.selectExpr(
        *TRIAL_KEY,
        "evidence",
        "promise",
        *(f"settings.{name}" for name in space.HYPERPARAMETER_NAMES),
    )
