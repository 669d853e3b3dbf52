SELECT store_id, method, count(prediction - demand) AS pairs,
    sqrt(avg(pow(prediction - demand, 2))) AS rmse
FROM (
    SELECT store_id, demand, lag_t28::DOUBLE AS lag_t28, COLUMNS('^rolling_mean_'),
        (SELECT avg(demand) FROM cells WHERE day_no BETWEEN 1519 AND 1885) AS train_mean
    FROM cells
    JOIN panel_windows USING (id, date)
    WHERE day_no >= 1886
) UNPIVOT INCLUDE NULLS (prediction FOR method IN (COLUMNS(* EXCLUDE (store_id, demand))))
GROUP BY store_id, method
