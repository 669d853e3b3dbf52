SELECT item_id, units, position, cumulative / grand_total AS cumulative_share,
    CASE WHEN (cumulative - units) * 100 < grand_total * 80 THEN 'A'
        WHEN (cumulative - units) * 100 < grand_total * 95 THEN 'B'
        ELSE 'C' END AS volume_class
FROM (
    SELECT *, row_number() OVER by_volume AS position, sum(units) OVER by_volume AS cumulative,
        if(sum(units) OVER () > 0, sum(units) OVER (), NULL) AS grand_total
    FROM (SELECT item_id, coalesce(sum(demand), 0)::BIGINT AS units FROM cells GROUP BY item_id)
    WINDOW by_volume AS (ORDER BY units DESC, item_id)
)
