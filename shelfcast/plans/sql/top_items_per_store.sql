SELECT store_id, year, row_number() OVER (store_year ORDER BY units DESC, item_id)::INT AS position,
    item_id, units, units / sum(units) OVER store_year AS share
FROM (
    SELECT store_id, year(date)::INT AS year, item_id, sum(demand)::BIGINT AS units
    FROM cells
    GROUP BY ALL
)
WHERE units > 0
WINDOW store_year AS (PARTITION BY store_id, year)
QUALIFY position <= 9
