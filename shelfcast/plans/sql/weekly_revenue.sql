SELECT store_id, dept_id, wm_yr_wk, min(date) AS week_start,
    coalesce(sum(demand), 0)::BIGINT AS units,
    coalesce(sum(demand * sell_price), 0) AS revenue,
    coalesce(sum(demand) FILTER (sell_price IS NULL), 0)::BIGINT AS unpriced_units
FROM priced_cells
GROUP BY ALL
