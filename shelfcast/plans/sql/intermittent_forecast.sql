WITH sales AS (
    SELECT id, position, demand::DOUBLE AS size,
        (position - lag(position) OVER (PARTITION BY id ORDER BY position))::DOUBLE AS gap
    FROM (SELECT *, count(demand) OVER (PARTITION BY id ORDER BY day_no) AS position FROM cells)
    WHERE demand > 0
), smoothed AS (
    SELECT id, count(size) AS selling_days,
        list_reduce(list(size ORDER BY position), lambda level, x: level + 0.1 * (x - level))
            AS smoothed_size,
        list_reduce(
            list(gap ORDER BY position) FILTER (gap IS NOT NULL),
            lambda level, x: level + 0.1 * (x - level)
        ) AS smoothed_gap
    FROM product
    LEFT JOIN sales USING (id)
    GROUP BY id
)
SELECT *, coalesce(smoothed_size / smoothed_gap, 0) AS forecast FROM smoothed
