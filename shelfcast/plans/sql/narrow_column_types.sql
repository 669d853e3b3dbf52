SELECT table_name, column_name, min(value) AS min_value, max(value) AS max_value,
    CASE WHEN column_name = 'sell_price'
            THEN if(max(abs(value)) < 3.4028234663852886e38, 'float', 'double')
        WHEN min_value IS NULL THEN if(column_name = 'wm_yr_wk', 'bigint', 'int')
        WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
        WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
        WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
        ELSE 'bigint' END AS narrow_type
FROM (
    SELECT 'retail_calendar' AS table_name, *
    FROM (
        SELECT COLUMNS('^(wm_yr_wk|wday|month|year|snap_.*)$')::DOUBLE
        FROM retail_calendar
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sell_prices' AS table_name, *
    FROM (
        SELECT wm_yr_wk, sell_price
        FROM sell_prices
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sales_wide' AS table_name, *
    FROM (
        SELECT COLUMNS('^d_')
        FROM sales_wide
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
GROUP BY table_name, column_name
