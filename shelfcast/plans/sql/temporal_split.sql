SELECT
    CASE WHEN date <= DATE '2016-03-27' THEN 'train'
        WHEN date <= DATE '2016-04-24' THEN 'validation'
        ELSE 'test' END AS split,
    id, min(date) AS first_date, max(date) AS last_date, count(*) AS row_count,
    count(demand) AS labelled_rows, coalesce(sum(demand), 0)::BIGINT AS demand
FROM panel_days
WHERE date >= DATE '2015-03-27'
GROUP BY split, id
