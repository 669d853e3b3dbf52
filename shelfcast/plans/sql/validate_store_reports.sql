WITH checked AS (
    SELECT report.*,
        CASE WHEN report.item_id IS NULL OR sale_date IS NULL OR units IS NULL THEN 'incomplete'
            WHEN units < 0 THEN 'negative'
            WHEN id IS NULL THEN 'unknown_series'
            WHEN sale_date NOT IN (SELECT date FROM retail_calendar) THEN 'unknown_date'
        END AS fault
    FROM (SELECT *, count(*) AS copies FROM store_reports GROUP BY ALL) AS report
    LEFT JOIN product USING (store_id, item_id)
)
SELECT report_id, store_id, copies,
    coalesce(fault, if(row_number() OVER newest_first = 1, 'current', 'superseded')) AS status
FROM checked
WINDOW newest_first AS (
    PARTITION BY store_id, item_id, sale_date, fault ORDER BY received_at DESC, report_id DESC
)
