SELECT column_name, label,
    (row_number() OVER (PARTITION BY column_name ORDER BY bool_and(priced), label) - 1)::INT
        AS code,
    bool_and(priced) AS is_new
FROM (
    SELECT item_id, store_id, false AS priced FROM sales_wide
    UNION
    SELECT item_id, store_id, true FROM sell_prices
) UNPIVOT (label FOR column_name IN (item_id, store_id))
GROUP BY column_name, label
