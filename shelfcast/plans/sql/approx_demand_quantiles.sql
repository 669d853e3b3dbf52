SELECT store_id, cat_id, percent, len(sorted) AS cells,
    sorted[(len(sorted) * percent + 99) // 100] AS demand
FROM (
    SELECT store_id, cat_id, list_sort(list(demand)) AS sorted,
        unnest([50, 75, 90, 95, 99]) AS percent
    FROM cells
    WHERE demand IS NOT NULL
    GROUP BY store_id, cat_id
)
