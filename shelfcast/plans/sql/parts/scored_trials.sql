-- Each logged trial once, with its mean score and rank if it is scored.
SELECT *, if(score IS NULL, NULL, rank() OVER best_first)::INT AS rank_test_score
FROM (
    SELECT DISTINCT *, (split0_test_score + split1_test_score + split2_test_score) / 3 AS score
    FROM search_trials
)
WINDOW best_first AS (PARTITION BY search_id ORDER BY score DESC NULLS LAST)
