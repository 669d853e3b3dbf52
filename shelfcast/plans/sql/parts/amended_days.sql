-- Each series' demand through both horizons: the report that counts, else the cell.
SELECT id, date, if(date <= DATE '2016-05-22', coalesce(units, demand), NULL) AS demand
FROM (SELECT *, DATE '2011-01-28' + unnest(range(1, 1970))::INT AS date FROM product)
LEFT JOIN (SELECT id, date, demand FROM cells) USING (id, date)
LEFT JOIN (SELECT *, sale_date AS date FROM counting_reports) USING (store_id, item_id, date)
