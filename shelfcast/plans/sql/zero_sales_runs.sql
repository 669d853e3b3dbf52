SELECT id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS days,
    count(sell_price)::INT AS priced_days, max(day_no) = 1913 AS ongoing
FROM (
    SELECT *, count(*) FILTER (demand IS DISTINCT FROM 0) OVER so_far AS run,
        count(*) FILTER (demand > 0) OVER so_far AS earlier_sales
    FROM priced_cells
    WINDOW so_far AS (PARTITION BY id ORDER BY date)
)
WHERE demand = 0 AND earlier_sales > 0
GROUP BY id, run
HAVING count(*) >= 28
