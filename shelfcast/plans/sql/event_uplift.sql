WITH own_days AS (
    SELECT DISTINCT date, event_name
    FROM (SELECT date, unnest([event_name_1, event_name_2]) AS event_name FROM retail_calendar)
    WHERE event_name IS NOT NULL AND date <= DATE '2016-04-24'
), base_days AS (
    SELECT DISTINCT date, event_name
    FROM (SELECT unnest([date - 7, date + 7]) AS date, event_name FROM own_days)
    JOIN retail_calendar USING (date)
    WHERE event_name_1 IS NULL AND event_name_2 IS NULL
)
SELECT *, event_mean / nullif(base_mean, 0) AS uplift
FROM (
    SELECT event_name, cat_id, count(DISTINCT date) AS event_days, avg(demand) AS event_mean
    FROM own_days
    JOIN cells USING (date)
    GROUP BY ALL
)
LEFT JOIN (
    SELECT event_name, cat_id, avg(demand) AS base_mean
    FROM base_days
    JOIN cells USING (date)
    GROUP BY ALL
) USING (event_name, cat_id)
