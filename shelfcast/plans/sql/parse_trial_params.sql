WITH texts AS (
    SELECT DISTINCT search_id, trial, params,
        '\(''([a-z_]+)'', (-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\)' AS pair
    FROM search_trials
), pairs AS (
    SELECT search_id, trial,
        unnest(regexp_extract_all(params, pair, 1)) AS setting,
        unnest(regexp_extract_all(params, pair, 2))::DOUBLE AS value
    FROM texts
    WHERE params
        = 'OrderedDict([' || array_to_string(regexp_extract_all(params, pair), ', ') || '])'
), readable AS (
    SELECT search_id, trial,
        bool_and(value BETWEEN low AND high AND (prior != 'integer' OR value = floor(value))) AS ok,
        max(value) FILTER (setting = 'learning_rate') AS learning_rate,
        max(value) FILTER (setting = 'num_leaves') AS num_leaves,
        max(value) FILTER (setting = 'max_depth') AS max_depth,
        max(value) FILTER (setting = 'min_child_samples') AS min_child_samples,
        max(value) FILTER (setting = 'max_bin') AS max_bin,
        max(value) FILTER (setting = 'subsample') AS subsample,
        max(value) FILTER (setting = 'subsample_freq') AS subsample_freq,
        max(value) FILTER (setting = 'colsample_bytree') AS colsample_bytree,
        max(value) FILTER (setting = 'min_child_weight') AS min_child_weight,
        max(value) FILTER (setting = 'subsample_for_bin') AS subsample_for_bin,
        max(value) FILTER (setting = 'reg_lambda') AS reg_lambda,
        max(value) FILTER (setting = 'reg_alpha') AS reg_alpha,
        max(value) FILTER (setting = 'scale_pos_weight') AS scale_pos_weight,
        max(value) FILTER (setting = 'n_estimators') AS n_estimators
    FROM pairs
    LEFT JOIN setting_ranges USING (setting)
    GROUP BY search_id, trial
    HAVING count(*) = 14 AND count(DISTINCT setting) FILTER (prior IS NOT NULL) = 14
)
SELECT search_id, trial,
    CASE WHEN ok THEN 'ok' WHEN NOT ok THEN 'out_of_range' ELSE 'unreadable' END AS status,
    readable.* EXCLUDE (search_id, trial, ok)
FROM texts
LEFT JOIN readable USING (search_id, trial)
