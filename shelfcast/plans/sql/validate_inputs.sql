WITH expected AS (
    SELECT id, unnest([id, item_id || '_' || store_id || '_evaluation']) AS template_id
    FROM product
), price_rows AS (
    SELECT item_id || '_' || store_id || '_validation' AS id, count(*) AS copies
    FROM sell_prices
    GROUP BY store_id, item_id, wm_yr_wk, sell_price
)
SELECT check_name, id, sum(faults)::BIGINT AS faults
FROM (
    SELECT 'null_demand' AS check_name, id, 1 AS faults FROM cells WHERE demand IS NULL
    UNION ALL
    SELECT 'negative_demand', id, 1 FROM cells WHERE demand < 0
    UNION ALL
    SELECT 'sold_without_price', id, 1 FROM priced_cells
    WHERE demand > 0 AND coalesce(sell_price, 0) <= 0
    UNION ALL
    SELECT 'missing_template', id, 1 FROM expected
    WHERE template_id NOT IN (SELECT id FROM forecast_template)
    UNION ALL
    SELECT 'repeated_price', id, copies - 1 FROM price_rows WHERE copies > 1
    UNION ALL
    SELECT 'price_without_series', id, 1 FROM price_rows WHERE id NOT IN (SELECT id FROM product)
    UNION ALL
    SELECT 'template_without_series', id, 1 FROM forecast_template
    WHERE id NOT IN (SELECT template_id FROM expected)
)
GROUP BY check_name, id
