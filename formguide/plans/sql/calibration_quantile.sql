-- Draw calibration per model run in exact decile bins.
WITH scored AS {{scored_forecasts}},
sorted AS (SELECT run_id, list(prob_d ORDER BY prob_d) AS probabilities, count(*) AS n FROM scored GROUP BY run_id),
deciles AS (SELECT run_id, [probabilities[k * (n - 1) // 10 + 1] FOR k IN range(1, 10)] AS edges FROM sorted)
SELECT run_id, len([e FOR e IN edges IF e < prob_d])::INT AS bin, count(*) AS forecast_count,
       avg(prob_d) AS predicted_prob, avg((result = 'D')::INT) AS actual_freq
FROM scored JOIN deciles USING (run_id)
GROUP BY ALL
