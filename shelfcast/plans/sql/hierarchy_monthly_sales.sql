SELECT *,
    lag(units, 12) OVER (
        PARTITION BY product_level, product, place_level, place ORDER BY month_start
    ) AS units_year_before
FROM (
    SELECT product_level, product, place_level, place,
        date_trunc('month', date)::DATE AS month_start, coalesce(sum(demand), 0)::BIGINT AS units
    FROM cells
    JOIN series_groups USING (id)
    GROUP BY ALL
)
