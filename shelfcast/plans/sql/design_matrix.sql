SELECT id, date,
    CASE WHEN date <= DATE '2016-03-27' THEN 'train'
        WHEN date <= DATE '2016-04-24' THEN 'validation'
        ELSE 'test' END AS split,
    if(date <= DATE '2016-04-24', demand::DOUBLE, NULL) AS label,
    item_id::DOUBLE AS item_id, dept_id::DOUBLE AS dept_id, cat_id::DOUBLE AS cat_id,
    store_id::DOUBLE AS store_id, state_id::DOUBLE AS state_id, year::DOUBLE AS year,
    month::DOUBLE AS month, week::DOUBLE AS week, day::DOUBLE AS day,
    dayofweek::DOUBLE AS dayofweek, event_name_1::DOUBLE AS event_name_1,
    event_type_1::DOUBLE AS event_type_1, event_name_2::DOUBLE AS event_name_2,
    event_type_2::DOUBLE AS event_type_2, snap_ca::DOUBLE AS snap_ca,
    snap_tx::DOUBLE AS snap_tx, snap_wi::DOUBLE AS snap_wi, sell_price, lag_t28, lag_t29,
    lag_t30, rolling_mean_t7, rolling_std_t7, rolling_mean_t30, rolling_mean_t90,
    rolling_mean_t180, rolling_std_t30, price_change_t1, price_change_t365,
    rolling_price_std_t7, rolling_price_std_t30, rolling_skew_t30, rolling_kurt_t30
FROM build_feature_table
WHERE date >= DATE '2015-03-27'
