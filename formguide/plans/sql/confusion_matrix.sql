-- All nine cells of result and pick per model run.
SELECT run_id, actual AS result, pick AS predicted,
       count(*) FILTER (s.result = actual AND s.predicted = pick) AS forecast_count
FROM {{scored_forecasts}} s, unnest(['A', 'D', 'H']) a(actual), unnest(['A', 'D', 'H']) p(pick)
GROUP BY run_id, actual, pick
