-- The distinct forecasts that have a prediction and a known demand.
SELECT *, prediction - demand AS error
FROM (SELECT DISTINCT * FROM issued_forecasts)
JOIN cells USING (id, date)
WHERE prediction IS NOT NULL AND demand IS NOT NULL
