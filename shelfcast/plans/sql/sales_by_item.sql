SELECT item_id, coalesce(sum(demand), 0)::BIGINT AS demand
FROM panel_days
WHERE item_id IS NOT NULL
GROUP BY item_id
