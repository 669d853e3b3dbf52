SELECT report_id, store_id, item_id, sale_date, units, id, dept_id, cat_id, state_id,
    wm_yr_wk, event_name_1, sell_price
FROM valid_reports
LEFT JOIN product USING (store_id, item_id)
LEFT JOIN retail_calendar ON date = sale_date
LEFT JOIN distinct_prices USING (store_id, item_id, wm_yr_wk)
