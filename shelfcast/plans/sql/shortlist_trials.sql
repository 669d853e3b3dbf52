SELECT search_id, trial, params, score AS mean_test_score, rank_test_score
FROM scored_trials
WHERE rank_test_score <= 50
