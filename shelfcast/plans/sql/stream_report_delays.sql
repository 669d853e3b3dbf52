SELECT store_id, received_at::DATE AS received_date, hour(received_at)::INT AS received_hour,
    count(*) AS reports, count(*) - count(delay) AS invalid, count(*) FILTER (delay > 1) AS late,
    max(delay)::INT AS max_delay_days
FROM (SELECT DISTINCT * FROM store_reports)
LEFT JOIN (SELECT report_id, received_at::DATE - sale_date AS delay FROM valid_reports)
    USING (report_id)
GROUP BY ALL
