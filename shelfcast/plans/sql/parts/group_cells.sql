-- The summed error and demand of each run, group and date.
SELECT model, origin, product_level, product, place_level, place, date,
    sum(error) AS error, sum(demand) AS demand
FROM forecast_pairs
JOIN series_groups USING (id)
GROUP BY ALL
