-- The latest valid report of each store, item and date.
SELECT *, count(*) OVER same_day AS versions
FROM valid_reports
WINDOW same_day AS (PARTITION BY store_id, item_id, sale_date)
QUALIFY row_number() OVER (same_day ORDER BY received_at DESC, report_id DESC) = 1
