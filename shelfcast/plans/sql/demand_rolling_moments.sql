SELECT id, date, rolling_std_t7, rolling_std_t30, rolling_skew_t30, rolling_kurt_t30
FROM panel_windows
