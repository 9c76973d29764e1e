-- Precision, recall and F1 per model run and outcome, with their means.
WITH classes AS (
    SELECT run_id, outcome,
           coalesce(avg(correct::INT) FILTER (predicted = outcome), 0) AS precision_score,
           coalesce(avg(correct::INT) FILTER (result = outcome), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
           count(*) FILTER (result = outcome) AS support
    FROM (SELECT *, unnest(['A', 'D', 'H']) AS outcome FROM {{scored_forecasts}})
    GROUP BY run_id, outcome
)
FROM classes
UNION ALL
SELECT run_id, 'macro', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
       weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes GROUP BY run_id
