WITH fields AS (
    SELECT *, [cut.store, cut.item, cut.week, cut.price] AS raw
    FROM (
        SELECT *, regexp_extract(
            line || ',',
            '^' || repeat('("(?:[^"]|"")*"|[^,"]*),', 4) || '$',
            ['store', 'item', 'week', 'price']
        ) AS cut
        FROM price_lines
    )
), unquoted AS (
    SELECT *,
        list_transform(raw, lambda text: if(text[1] = '"', replace(text[2:-2], '""', '"'), text))
            AS field,
        CASE WHEN coalesce(line, '') = '' THEN 'blank'
            WHEN line = 'store_id,item_id,wm_yr_wk,sell_price' THEN 'header'
            WHEN field[1] != '' AND field[2] != ''
                AND regexp_full_match(field[3], '[0-9]{1,18}')
                AND regexp_full_match(field[4], '[0-9]+(\.[0-9]+)?') THEN 'ok'
            ELSE 'bad' END AS status
    FROM fields
)
SELECT line_id, file_name, status,
    if(status = 'ok', field[1], NULL) AS store_id,
    if(status = 'ok', field[2], NULL) AS item_id,
    if(status = 'ok', field[3], NULL)::BIGINT AS wm_yr_wk,
    if(status = 'ok', field[4], NULL)::DOUBLE AS sell_price
FROM unquoted
