SELECT search_id, setting, count(*) AS trials,
    CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT score) > 1
        THEN corr(if(prior = 'log-uniform', ln(value), value), score) END AS correlation,
    first(value ORDER BY score DESC, trial) AS best_value
FROM (
    SELECT *
    FROM parse_trial_params
    UNPIVOT (value FOR setting IN (COLUMNS(* EXCLUDE (search_id, trial, status))))
)
JOIN scored_trials USING (search_id, trial)
JOIN setting_ranges USING (setting)
WHERE status = 'ok' AND score IS NOT NULL
GROUP BY search_id, setting
