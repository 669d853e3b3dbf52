SELECT model, store_id,
    row_number() OVER (PARTITION BY model, store_id ORDER BY rmse DESC, id)::INT AS position,
    id, pairs, rmse
FROM (
    SELECT model, store_id, id, count(*) AS pairs,
        sqrt(avg(error * error ORDER BY error * error)) AS rmse
    FROM forecast_pairs
    GROUP BY ALL
)
QUALIFY position <= 10
