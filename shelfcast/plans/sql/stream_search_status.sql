SELECT search_id, count(*) AS trials, count(*) - count(score) AS failed, max(trial) AS last_trial,
    first(-score ORDER BY trial DESC) AS last_rmse,
    min(trial) FILTER (rank_test_score = 1) AS best_trial, min(-score) AS best_rmse
FROM scored_trials
GROUP BY search_id
