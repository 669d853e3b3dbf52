SELECT model, pair.cat_id, (pair.date - origin)::INT AS step, count(*) AS pairs,
    sqrt(avg(error * error)) AS rmse,
    sqrt(avg(pow(earlier.demand - pair.demand, 2))) AS naive_rmse
FROM forecast_pairs AS pair
JOIN cells AS earlier ON earlier.id = pair.id AND earlier.date = pair.date - 28
WHERE step BETWEEN 1 AND 28 AND earlier.demand IS NOT NULL
GROUP BY ALL
