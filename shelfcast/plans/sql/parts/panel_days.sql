-- The history and the first horizon, without calendar or prices.
SELECT *, 'train' AS part FROM cells
UNION ALL BY NAME
SELECT *, day[3:]::INT AS day_no, DATE '2011-01-28' + day[3:]::INT AS date
FROM horizon_rows
WHERE part = 'test1'
