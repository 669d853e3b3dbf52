SELECT store_id, date,
    count(listed) AS expected,
    count(listed) FILTER (first_receipt IS NOT NULL) AS reported,
    count(listed) FILTER (first_receipt::DATE <= date + 1) AS on_time
FROM (SELECT *, DATE '2016-04-25' + unnest(range(28))::INT AS date FROM product)
JOIN retail_calendar USING (date)
LEFT JOIN (SELECT *, true AS listed FROM distinct_prices) USING (store_id, item_id, wm_yr_wk)
LEFT JOIN (
    SELECT store_id, item_id, sale_date AS date, min(received_at) AS first_receipt
    FROM valid_reports
    GROUP BY ALL
) USING (store_id, item_id, date)
GROUP BY ALL
