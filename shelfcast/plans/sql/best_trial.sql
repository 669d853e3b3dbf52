SELECT search_id, trial, params, round_even(-score, 4) AS best_rmse,
    count(*) OVER (PARTITION BY search_id) AS trials
FROM scored_trials
QUALIFY score IS NOT NULL
    AND row_number() OVER (PARTITION BY search_id ORDER BY score DESC NULLS LAST, trial) = 1
