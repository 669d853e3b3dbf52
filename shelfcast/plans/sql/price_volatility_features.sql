SELECT id, date, rolling_price_std_t7, rolling_price_std_t30 FROM price_windows
