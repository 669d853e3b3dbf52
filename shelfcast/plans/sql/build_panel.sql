SELECT
    id, item_id, dept_id, cat_id, store_id, state_id, demand, part, date, wm_yr_wk,
    event_name_1, event_type_1, event_name_2, event_type_2, snap_ca, snap_tx, snap_wi,
    sell_price
FROM panel_days
JOIN retail_calendar USING (date)
LEFT JOIN distinct_prices USING (store_id, item_id, wm_yr_wk)
