SELECT id, date, rolling_mean_t7, rolling_mean_t30, rolling_mean_t90, rolling_mean_t180
FROM panel_windows
