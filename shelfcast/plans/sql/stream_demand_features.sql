SELECT id, date, lag_t28, rolling_mean_t7, rolling_std_t7, rolling_mean_t30, rolling_std_t30
FROM amended_windows
WHERE date >= DATE '2016-05-23'
