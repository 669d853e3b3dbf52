WITH points AS (
    SELECT id, item_id, sell_price,
        ln(sell_price) - avg(ln(sell_price)) OVER series AS x,
        ln(sum(demand)) - avg(ln(sum(demand))) OVER series AS y,
        min(sell_price) OVER series < max(sell_price) OVER series AS price_varies
    FROM priced_cells
    WHERE sell_price > 0
    GROUP BY id, item_id, wm_yr_wk, sell_price
    HAVING count(demand) = 7 AND sum(demand) > 0
    WINDOW series AS (PARTITION BY id)
)
SELECT item_id, count(id) AS points, count(DISTINCT id) AS stores,
    if(bool_or(price_varies), sum(x * y) / sum(x * x), NULL) AS elasticity
FROM (SELECT DISTINCT item_id FROM product)
LEFT JOIN points USING (item_id)
GROUP BY item_id
