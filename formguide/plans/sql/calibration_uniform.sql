-- Draw calibration per model run in ten bins of equal width.
SELECT run_id, len([k FOR k IN range(1, 10) IF k / 10 < prob_d])::INT AS bin, count(*) AS forecast_count,
       avg(prob_d) AS predicted_prob, avg((result = 'D')::INT) AS actual_freq
FROM {{scored_forecasts}}
GROUP BY ALL
