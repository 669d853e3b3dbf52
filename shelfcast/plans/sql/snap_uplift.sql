SELECT state_id, dept_id,
    count(demand) FILTER (benefit_day) AS snap_cells,
    count(demand) FILTER (NOT benefit_day) AS other_cells,
    avg(demand) FILTER (benefit_day) AS snap_mean,
    avg(demand) FILTER (NOT benefit_day) AS other_mean,
    snap_mean / nullif(other_mean, 0) AS uplift
FROM (
    SELECT state_id, dept_id, demand,
        1 = CASE state_id WHEN 'CA' THEN snap_ca WHEN 'TX' THEN snap_tx WHEN 'WI' THEN snap_wi
            ELSE 0 END AS benefit_day
    FROM cells
    JOIN retail_calendar USING (date)
)
GROUP BY state_id, dept_id
