SELECT model, origin, store_id, date, count(*) AS series, sum(prediction) AS forecast_units,
    sum(demand)::BIGINT AS actual_units, sum(prediction) / nullif(sum(demand), 0) AS ratio
FROM forecast_pairs
GROUP BY ALL
