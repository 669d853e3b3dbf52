-- Each history day of each series with its week and price.
SELECT cells.*, wm_yr_wk, sell_price
FROM cells
JOIN retail_calendar USING (date)
LEFT JOIN distinct_prices USING (store_id, item_id, wm_yr_wk)
