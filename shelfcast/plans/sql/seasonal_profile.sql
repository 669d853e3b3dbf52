SELECT store_id, cat_id, cycle, slot, count(demand) AS cells, avg(demand) AS mean_demand,
    avg(demand) / nullif(any_value(overall), 0) AS seasonal_index
FROM (
    SELECT store_id, cat_id, demand, unnest(['dayofweek', 'month']) AS cycle,
        unnest([isodow(date) - 1, month(date)])::INT AS slot
    FROM cells
)
JOIN (SELECT store_id, cat_id, avg(demand) AS overall FROM cells GROUP BY ALL)
    USING (store_id, cat_id)
GROUP BY ALL
