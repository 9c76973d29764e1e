-- Accuracy and log loss per model run.
SELECT run_id, count(*) AS forecast_count, avg(correct::INT) AS accuracy, avg((result = 'H')::INT) AS naive_accuracy,
       accuracy - naive_accuracy AS accuracy_gain, avg(loss) AS log_loss
FROM {{scored_forecasts}}
GROUP BY run_id
