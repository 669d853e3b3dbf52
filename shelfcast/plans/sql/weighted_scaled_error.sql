WITH daily AS (
    SELECT product_level, product, place_level, place, date,
        coalesce(sum(demand), 0) AS units, coalesce(sum(demand * sell_price), 0) AS revenue
    FROM priced_cells
    JOIN series_groups USING (id)
    GROUP BY ALL
), changes AS (
    SELECT *, units - lag(units) OVER (same_group ORDER BY date) AS change,
        min(date) FILTER (units != 0) OVER same_group AS first_sale
    FROM daily
    WINDOW same_group AS (PARTITION BY product_level, product, place_level, place)
), scaled AS (
    SELECT model, origin, product_level, product, place_level, place, squared_error,
        nullif(avg(change * change) FILTER (date > first_sale AND date <= origin), 0) AS scale,
        coalesce(sum(revenue) FILTER (date BETWEEN origin - 27 AND origin), 0) AS weight
    FROM (
        SELECT * EXCLUDE (date, error, demand), avg(error * error) AS squared_error
        FROM group_cells
        GROUP BY ALL
    )
    JOIN changes USING (product_level, product, place_level, place)
    GROUP BY ALL
)
SELECT model, origin, product_level, place_level, count(scale) AS group_count,
    sum(weight * sqrt(squared_error / scale)) / nullif(sum(weight) FILTER (scale > 0), 0)
        AS scaled_error
FROM scaled
GROUP BY ALL
