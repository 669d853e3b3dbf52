SELECT id, item_id, dept_id, cat_id, store_id, state_id, day, demand, part
FROM panel_days
WHERE day_no >= 1804
