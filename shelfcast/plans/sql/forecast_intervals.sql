SELECT model, origin, id, date, prediction, coalesce(len(residuals), 0) AS past_pairs,
    prediction + residuals[(10 * len(residuals) + 99) // 100] AS lower_bound,
    prediction + residuals[(90 * len(residuals) + 99) // 100] AS upper_bound,
    demand, demand BETWEEN lower_bound - 1e-9 AND upper_bound + 1e-9 AS covered
FROM (SELECT DISTINCT * FROM issued_forecasts)
LEFT JOIN (
    SELECT model, origin, id, list(-error ORDER BY -error) AS residuals FROM past_pairs GROUP BY ALL
) USING (model, origin, id)
LEFT JOIN cells USING (id, date)
WHERE prediction IS NOT NULL
