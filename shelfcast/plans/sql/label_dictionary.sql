SELECT column_name, label,
    (row_number() OVER (PARTITION BY column_name ORDER BY label) - 1)::INT AS code,
    count(*) AS panel_rows
FROM (
    SELECT item_id, dept_id, cat_id, store_id, state_id, coalesce(COLUMNS('^event_'), 'unknown')
    FROM build_panel
) UNPIVOT (label FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, label
