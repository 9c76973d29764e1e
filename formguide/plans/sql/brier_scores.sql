-- The mean squared error per model run and outcome.
SELECT run_id, outcome, count(*) AS forecast_count, avg((chance - (result = outcome)::INT) ** 2) AS brier
FROM (SELECT *, unnest(['A', 'D', 'H']) AS outcome, unnest(chances) AS chance FROM {{scored_forecasts}})
GROUP BY run_id, outcome
