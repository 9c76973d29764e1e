SELECT run_id,
       CASE WHEN m.game_id IS NULL THEN 'unknown_game'
            WHEN home_score IS NULL OR away_score IS NULL THEN 'unplayed'
            WHEN prob_a BETWEEN 0 AND 1 AND prob_d BETWEEN 0 AND 1 AND prob_h BETWEEN 0 AND 1
             AND NOT isnan(prob_a + prob_d + prob_h) THEN 'scored'
            ELSE 'unusable_probabilities' END AS outcome,
       count(*) AS forecast_count
FROM holdout_forecasts f LEFT JOIN stored_matches m ON f.game_id = m.game_id
GROUP BY ALL
