SELECT id, date, sell_price, lag_price_t1, rolling_price_max_t365,
    price_change_t1, price_change_t365
FROM price_windows
