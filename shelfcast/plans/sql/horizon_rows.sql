SELECT future.id, item_id, dept_id, cat_id, store_id, state_id,
    'd_' || (if(part = 'test1', 1913, 1941) + step[2:]::INT) AS day, demand, part
FROM (
    SELECT *, unnest(['test1', 'test2']) AS part
    FROM forecast_template UNPIVOT INCLUDE NULLS (demand FOR step IN (COLUMNS('^f[0-9]+$')))
) AS future
LEFT JOIN product
    ON product.id = if(part = 'test1', future.id, replace(future.id, '_evaluation', '_validation'))
WHERE contains(future.id, if(part = 'test1', 'validation', 'evaluation'))
