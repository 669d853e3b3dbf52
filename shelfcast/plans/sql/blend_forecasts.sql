SELECT origin, id, date, count(*) AS models, count(past_error) = count(*) AS weighted,
    CASE
        WHEN count(past_error) < count(*) THEN avg(prediction)
        WHEN min(past_error) = 0 THEN avg(prediction) FILTER (past_error = 0)
        ELSE sum(prediction / past_error) / sum(1 / past_error)
    END AS prediction
FROM (SELECT DISTINCT * FROM issued_forecasts)
LEFT JOIN (
    SELECT model, origin, id, avg(error * error) AS past_error FROM past_pairs GROUP BY ALL
) USING (model, origin, id)
WHERE prediction IS NOT NULL AND date - origin BETWEEN 1 AND 28
GROUP BY origin, id, date
