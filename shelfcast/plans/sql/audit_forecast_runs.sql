SELECT model, origin, id, count(asked) > 0 AS expected,
    28 - count(DISTINCT date) FILTER (date - origin BETWEEN 1 AND 28) AS missing_days,
    count(DISTINCT date) FILTER (date - origin BETWEEN 1 AND 28 AND prediction IS NULL)
        AS null_days,
    count(DISTINCT date) FILTER (date - origin NOT BETWEEN 1 AND 28) AS stray_days,
    count(date) - count(DISTINCT date) AS repeated_rows
FROM issued_forecasts
FULL JOIN (
    SELECT model, origin, id, true AS asked FROM template_by_run WHERE contains(id, 'validation')
) USING (model, origin, id)
GROUP BY model, origin, id
HAVING NOT expected OR missing_days + null_days + stray_days + repeated_rows > 0
