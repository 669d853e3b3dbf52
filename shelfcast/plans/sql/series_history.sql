SELECT cat_id, id, day_no, date, demand
FROM cells
WHERE day_no >= 1549 AND id IN (
    SELECT id
    FROM cells
    GROUP BY cat_id, id
    QUALIFY row_number() OVER (PARTITION BY cat_id ORDER BY coalesce(sum(demand), 0) DESC, id) = 1
)
