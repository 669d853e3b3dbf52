-- Each series with its place in the hierarchies.
SELECT id, item_id, dept_id, cat_id, store_id, state_id FROM sales_wide
