-- The twelve groups that each series belongs to.
SELECT id, product_level, product,
    unnest(['all', 'state', 'store']) AS place_level,
    unnest(['all', state_id, store_id]) AS place
FROM (
    SELECT id, state_id, store_id,
        unnest(['all', 'cat', 'dept', 'item']) AS product_level,
        unnest(['all', cat_id, dept_id, item_id]) AS product
    FROM sales_wide
)
