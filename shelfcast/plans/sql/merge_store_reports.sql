SELECT id, date, coalesce(units, cells.demand) AS demand, report_id,
    CASE WHEN day_no IS NULL THEN 'inserted'
        WHEN units IS NULL OR units = cells.demand THEN 'kept'
        ELSE 'updated' END AS action
FROM cells
FULL JOIN (
    SELECT id, sale_date AS date, units, report_id
    FROM counting_reports
    JOIN product USING (store_id, item_id)
    WHERE sale_date BETWEEN DATE '2011-01-29' AND DATE '2016-05-22'
) USING (id, date)
