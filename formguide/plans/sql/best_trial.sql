-- The tuning runs ranked by log loss.
SELECT run_id, n_estimators, max_depth, min_samples_leaf, min_samples_split, max_features, log_loss, accuracy,
       row_number() OVER (ORDER BY round(log_loss, 10), run_id)::INT AS trial_rank, trial_rank = 1 AS is_best
FROM model_runs JOIN {{holdout_metrics}} USING (run_id)
WHERE purpose = 'tuning'
