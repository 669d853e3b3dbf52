-- One row for each store, item and week.
SELECT DISTINCT store_id, item_id, wm_yr_wk, sell_price FROM sell_prices
