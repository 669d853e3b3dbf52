SELECT store_id, sale_date, count(*) AS items, count(*) FILTER (units > 0) AS items_sold,
    sum(units)::BIGINT AS units
FROM counting_reports
GROUP BY store_id, sale_date
