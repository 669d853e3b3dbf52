-- One row for each series and day of the history.
SELECT id, item_id, dept_id, cat_id, store_id, state_id, day, demand,
    day[3:]::INT AS day_no, DATE '2011-01-28' + day[3:]::INT AS date
FROM sales_wide UNPIVOT INCLUDE NULLS (demand FOR day IN (COLUMNS('^d_[0-9]+$')))
