SELECT store_id, item_id, wm_yr_wk, coalesce(winner.sell_price, stored.sell_price) AS sell_price,
    stored.sell_price AS old_price, line_id,
    CASE WHEN stored.store_id IS NULL THEN 'inserted'
        WHEN line_id IS NULL OR winner.sell_price = stored.sell_price THEN 'kept'
        ELSE 'updated' END AS action
FROM distinct_prices AS stored
FULL JOIN (
    SELECT *
    FROM ingest_price_files
    WHERE status = 'ok'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY store_id, item_id, wm_yr_wk)
) AS winner USING (store_id, item_id, wm_yr_wk)
