SELECT id, item_id, dept_id, cat_id, store_id, state_id, day, demand FROM cells
