-- The demand features of every day once the stores' reports are applied.
-- The moments come from exact integer power sums.
SELECT id, date, lag_t28, lag_t29, lag_t30,
    rolling_mean_t7, rolling_mean_t30, rolling_mean_t90, rolling_mean_t180,
    sqrt((7 * week_s2 - week_s1 * week_s1) / 42) AS rolling_std_t7,
    sqrt(m2 / (30 * 29)) AS rolling_std_t30,
    if(m2 = 0, 0, m3 / pow(m2, 1.5) * sqrt(30 * 29) / 28) AS rolling_skew_t30,
    if(m2 = 0, -3, (31 * (m4 / pow(m2, 2) - 3) + 6) * 29 / (28 * 27)) AS rolling_kurt_t30
FROM (
    SELECT *,
        30 * s2 - s1 * s1 AS m2,
        900 * s3 - 90 * s1 * s2 + 2 * s1 * s1 * s1 AS m3,
        27000 * s4 - 3600 * s1 * s3 + 180 * s1 * s1 * s2 - 3 * s1 * s1 * s1 * s1 AS m4
    FROM (
        SELECT id, date,
            lag(demand, 28) OVER series AS lag_t28,
            lag(demand, 29) OVER series AS lag_t29,
            lag(demand, 30) OVER series AS lag_t30,
            if(count(x) OVER t7 = 7, sum(x) OVER t7 / 7, NULL) AS rolling_mean_t7,
            if(count(x) OVER t30 = 30, sum(x) OVER t30 / 30, NULL) AS rolling_mean_t30,
            if(count(x) OVER t90 = 90, sum(x) OVER t90 / 90, NULL) AS rolling_mean_t90,
            if(count(x) OVER t180 = 180, sum(x) OVER t180 / 180, NULL) AS rolling_mean_t180,
            if(count(x) OVER t7 = 7, sum(x) OVER t7, NULL) AS week_s1,
            sum(x * x) OVER t7 AS week_s2,
            if(count(x) OVER t30 = 30, sum(x) OVER t30, NULL) AS s1,
            sum(x * x) OVER t30 AS s2,
            sum(x * x * x) OVER t30 AS s3,
            sum(x * x * x * x) OVER t30 AS s4
        FROM (SELECT id, date, demand, demand::HUGEINT AS x FROM amended_days)
        WINDOW series AS (PARTITION BY id ORDER BY date),
            t7 AS (series ROWS BETWEEN 34 PRECEDING AND 28 PRECEDING),
            t30 AS (series ROWS BETWEEN 57 PRECEDING AND 28 PRECEDING),
            t90 AS (series ROWS BETWEEN 117 PRECEDING AND 28 PRECEDING),
            t180 AS (series ROWS BETWEEN 207 PRECEDING AND 28 PRECEDING)
    )
)
