SELECT cat_id, sale_date, count(*) AS pairs, sum(units)::BIGINT AS actual_units,
    sum(demand)::BIGINT AS forecast_units, sqrt(avg(pow(units - demand, 2))) AS rmse
FROM counting_reports
JOIN (SELECT *, date + 28 AS sale_date FROM cells WHERE day_no >= 1886 AND demand IS NOT NULL)
    USING (store_id, item_id, sale_date)
GROUP BY cat_id, sale_date
