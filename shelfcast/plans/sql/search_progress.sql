SELECT *, coalesce(best_trial = trial, false) AS improved
FROM (
    SELECT *, min(trial) FILTER (rmse IS NOT NULL) OVER (PARTITION BY search_id, best_rmse)
        AS best_trial
    FROM (
        SELECT search_id, trial, -score AS rmse,
            min(-score) OVER (PARTITION BY search_id ORDER BY trial) AS best_rmse
        FROM scored_trials
    )
)
