SELECT table_name, column_name, count(*) AS row_count,
    count(*) OVER (PARTITION BY table_name)::INT AS column_count,
    count(*) - count(value) AS null_count, sum(value) AS total
FROM (
    SELECT 'retail_calendar' AS table_name, *
    FROM (
        SELECT date - DATE '1970-01-01' AS date, length(COLUMNS('^(weekday|d|event_.*)$')),
            COLUMNS('^(wm_yr_wk|wday|month|year|snap_.*)$')::DOUBLE
        FROM retail_calendar
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sell_prices' AS table_name, *
    FROM (
        SELECT length(COLUMNS('_id$')), wm_yr_wk, sell_price
        FROM sell_prices
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sales_wide' AS table_name, *
    FROM (
        SELECT length(COLUMNS('id$')), COLUMNS('^d_')
        FROM sales_wide
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'forecast_template' AS table_name, *
    FROM (
        SELECT length(id) AS id, COLUMNS('^f')
        FROM forecast_template
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
GROUP BY table_name, column_name
