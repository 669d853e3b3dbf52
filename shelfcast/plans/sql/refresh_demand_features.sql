SELECT id, date,
    lag_t28::DOUBLE AS lag_t28, lag_t29::DOUBLE AS lag_t29, lag_t30::DOUBLE AS lag_t30,
    rolling_mean_t7, rolling_std_t7, rolling_mean_t30, rolling_mean_t90, rolling_mean_t180,
    rolling_std_t30, rolling_skew_t30, rolling_kurt_t30
FROM amended_windows
WHERE date >= DATE '2016-04-25'
