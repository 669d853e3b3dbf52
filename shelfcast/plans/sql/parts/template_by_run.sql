-- Every template row for every run.
SELECT run.model, run.origin, * EXCLUDE (run)
FROM (
    SELECT *,
        unnest((SELECT list(DISTINCT {model: model, origin: origin}) FROM issued_forecasts)) AS run
    FROM forecast_template
)
