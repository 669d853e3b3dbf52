SELECT model, origin, count(error) AS pairs, sqrt(avg(error * error)) AS rmse,
    avg(abs(error)) AS mae, avg(error) AS bias
FROM (SELECT DISTINCT model, origin FROM issued_forecasts)
LEFT JOIN forecast_pairs USING (model, origin)
GROUP BY model, origin
