-- For each run and id, the errors of its model on that id that were known at its origin.
SELECT run.model, run.origin, run.id, pair.error
FROM (SELECT DISTINCT model, origin, id FROM issued_forecasts) AS run
JOIN forecast_pairs AS pair
    ON pair.model = run.model AND pair.id = run.id
    AND pair.origin < run.origin AND pair.date <= run.origin
