-- How often each decision rule calls each outcome.
WITH calls AS (
    SELECT unnest(['argmax', 'draw_margin']) AS decision_rule, unnest([predicted_argmax, predicted]) AS decision
    FROM {{called_forecasts}}
)
SELECT decision_rule, outcome, count(*) FILTER (decision = outcome) AS call_count,
       avg((decision = outcome)::INT) AS call_share
FROM (SELECT *, unnest(['A', 'D', 'H']) AS outcome FROM unnest(['argmax', 'draw_margin']) r(decision_rule))
LEFT JOIN calls USING (decision_rule)
GROUP BY decision_rule, outcome
