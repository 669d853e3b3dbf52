SELECT split, feature, count(*) AS row_count, count(*) - count(value) AS null_count,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    CASE WHEN count(DISTINCT value) FILTER (label IS NOT NULL) > 1
        AND count(DISTINCT label) FILTER (value IS NOT NULL) > 1
        THEN corr(value, label) END AS label_correlation
FROM design_matrix
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (id, date, split, label))))
GROUP BY split, feature
