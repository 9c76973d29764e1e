-- Accuracy and the rate of called draws per model run and margin.
WITH called AS (
    SELECT *, if(confidence - list_sort(chances)[2] <= margin_pct / 100, 'D', predicted) AS decision
    FROM (SELECT *, unnest(range(21))::INT AS margin_pct FROM {{scored_forecasts}})
)
SELECT run_id, margin_pct, avg((decision = 'D')::INT) AS called_draw_rate,
       avg((result = 'D')::INT) AS actual_draw_rate, avg((decision = result)::INT) AS accuracy
FROM called
GROUP BY run_id, margin_pct
