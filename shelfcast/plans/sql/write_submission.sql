WITH complete AS (
    SELECT model, origin, id, list(prediction ORDER BY date) AS days
    FROM (SELECT DISTINCT * FROM issued_forecasts)
    WHERE date - origin BETWEEN 1 AND 28
    GROUP BY ALL
    HAVING count(prediction) = 28
)
SELECT model, origin, 'validation' AS block, id,
    days[1] AS f1, days[2] AS f2, days[3] AS f3, days[4] AS f4, days[5] AS f5, days[6] AS f6,
    days[7] AS f7, days[8] AS f8, days[9] AS f9, days[10] AS f10, days[11] AS f11,
    days[12] AS f12, days[13] AS f13, days[14] AS f14, days[15] AS f15, days[16] AS f16,
    days[17] AS f17, days[18] AS f18, days[19] AS f19, days[20] AS f20, days[21] AS f21,
    days[22] AS f22, days[23] AS f23, days[24] AS f24, days[25] AS f25, days[26] AS f26,
    days[27] AS f27, days[28] AS f28
FROM complete
SEMI JOIN forecast_template USING (id)
UNION ALL
SELECT model, origin, 'evaluation', id, COLUMNS('^f[0-9]+$')::DOUBLE
FROM template_by_run
ANTI JOIN complete USING (model, origin, id)
WHERE contains(id, 'evaluation')
