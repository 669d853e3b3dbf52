-- The price features of every panel day.
SELECT *,
    (lag_price_t1 - sell_price) / nullif(lag_price_t1, 0) AS price_change_t1,
    (rolling_price_max_t365 - sell_price) / nullif(rolling_price_max_t365, 0) AS price_change_t365
FROM (
    SELECT id, date, sell_price,
        lag(sell_price) OVER series AS lag_price_t1,
        if(count(sell_price) OVER t365 = 365, max(sell_price) OVER t365, NULL)
            AS rolling_price_max_t365,
        if(count(sell_price) OVER t7 = 7, stddev_samp(sell_price) OVER t7, NULL)
            AS rolling_price_std_t7,
        if(count(sell_price) OVER t30 = 30, stddev_samp(sell_price) OVER t30, NULL)
            AS rolling_price_std_t30
    FROM build_panel
    WINDOW series AS (PARTITION BY id ORDER BY date),
        t365 AS (series ROWS BETWEEN 365 PRECEDING AND 1 PRECEDING),
        t7 AS (series ROWS 6 PRECEDING),
        t30 AS (series ROWS 29 PRECEDING)
)
