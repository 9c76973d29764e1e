-- The model families ranked by the mean log loss of their comparison runs.
SELECT model_name, count(*) AS run_count, avg(log_loss) AS mean_log_loss, min(log_loss) AS min_log_loss,
       max(log_loss) AS max_log_loss, avg(accuracy) AS mean_accuracy,
       row_number() OVER (ORDER BY round(avg(log_loss), 10), model_name)::INT AS model_rank
FROM model_runs JOIN {{holdout_metrics}} USING (run_id)
WHERE purpose = 'comparison'
GROUP BY model_name
