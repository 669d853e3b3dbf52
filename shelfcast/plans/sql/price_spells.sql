WITH weeks AS (
    SELECT wm_yr_wk, min(date) AS first_date, max(date) AS last_date,
        row_number() OVER (ORDER BY min(date)) AS week_no
    FROM retail_calendar
    GROUP BY wm_yr_wk
), steps AS (
    SELECT *,
        if(lag(week_no) OVER listing = week_no - 1, lag(sell_price) OVER listing, NULL) AS before,
        week_no - row_number() OVER (PARTITION BY store_id, item_id, sell_price ORDER BY week_no)
            AS spell
    FROM distinct_prices
    JOIN weeks USING (wm_yr_wk)
    WHERE sell_price IS NOT NULL
    WINDOW listing AS (PARTITION BY store_id, item_id ORDER BY week_no)
)
SELECT store_id, item_id, min(first_date) AS start_date, max(last_date) AS end_date,
    count(*)::INT AS weeks, sell_price, first(before ORDER BY week_no) AS previous_price
FROM steps
GROUP BY store_id, item_id, sell_price, spell
