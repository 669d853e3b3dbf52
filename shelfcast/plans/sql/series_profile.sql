SELECT id, item_id, dept_id, cat_id, store_id, state_id,
    count(sale) AS selling_days, coalesce(sum(sale), 0)::BIGINT AS units,
    min(date) FILTER (demand > 0) AS first_sale, max(date) FILTER (demand > 0) AS last_sale,
    count(demand) FILTER (date >= opening) / nullif(count(sale), 0) AS mean_interval,
    var_pop(sale) / pow(avg(sale), 2) AS size_cv2, count(*) - count(demand) AS null_days
FROM (
    SELECT *, if(demand > 0, demand, NULL) AS sale,
        min(date) FILTER (demand > 0) OVER (PARTITION BY id) AS opening
    FROM cells
)
GROUP BY ALL
