SELECT id, date, lag_t28, lag_t29, lag_t30 FROM panel_windows
