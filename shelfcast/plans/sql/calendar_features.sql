SELECT date, d, year(date)::INT AS year, month(date)::INT AS month, week(date)::INT AS week,
    day(date)::INT AS day, (isodow(date) - 1)::INT AS dayofweek,
    coalesce(COLUMNS('^event_'), 'unknown')
FROM retail_calendar
