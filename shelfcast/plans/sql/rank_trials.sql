SELECT search_id, trial, score AS mean_test_score,
    CASE WHEN score IS NOT NULL
        THEN list_stddev_pop([split0_test_score, split1_test_score, split2_test_score])
    END AS std_test_score,
    rank_test_score
FROM scored_trials
