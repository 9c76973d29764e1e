-- How far each feature's mean on the fixtures lies from its mean on the training matches.
WITH numbers AS (SELECT dataset, COLUMNS('elo|squad|form|rest')::DOUBLE FROM {{feature_table}})
SELECT feature_name, avg(value) FILTER (dataset = 'training') AS training_mean,
       stddev_pop(value) FILTER (dataset = 'training') AS training_deviation,
       avg(value) FILTER (dataset = 'to_predict') AS fixture_mean,
       (fixture_mean - training_mean) / nullif(training_deviation, 0) AS shift
FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature_name IN (COLUMNS(* EXCLUDE (dataset))))
GROUP BY feature_name
