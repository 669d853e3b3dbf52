-- Each report that has all its fields and no negative units, once.
SELECT DISTINCT * FROM store_reports
WHERE item_id IS NOT NULL AND sale_date IS NOT NULL AND units >= 0
