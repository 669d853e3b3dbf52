SELECT later.id, lag_days, regr_count(later.demand, earlier.demand)::BIGINT AS pairs,
    CASE WHEN count(DISTINCT later.demand) FILTER (earlier.demand IS NOT NULL) > 1
        AND count(DISTINCT earlier.demand) FILTER (later.demand IS NOT NULL) > 1
        THEN corr(later.demand, earlier.demand) END AS correlation
FROM (SELECT id, day_no, demand, unnest(range(28, 57))::INT AS lag_days FROM cells) AS later
LEFT JOIN cells AS earlier ON earlier.id = later.id AND earlier.day_no = later.day_no - lag_days
GROUP BY later.id, lag_days
