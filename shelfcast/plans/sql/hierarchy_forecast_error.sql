SELECT model, origin, product_level, place_level, count(*) AS cells,
    sqrt(avg(error * error)) AS rmse,
    sqrt(avg(error * error)) / nullif(avg(demand), 0) AS relative_rmse
FROM group_cells
GROUP BY ALL
