-- The published forecasts with both decision rules' calls and the limited-data badge.
SELECT *,
       CASE WHEN prob_a BETWEEN 0 AND 1 AND prob_d BETWEEN 0 AND 1 AND prob_h BETWEEN 0 AND 1
                 AND NOT isnan(prob_a + prob_d + prob_h)
            THEN [prob_a, prob_d, prob_h] END AS chances,
       list_max(chances) AS confidence, ['A', 'D', 'H'][list_position(chances, confidence)] AS predicted_argmax,
       if(confidence - list_sort(chances)[2] <= 0.08::DOUBLE, 'D', predicted_argmax) AS predicted,
       (home_elo_missing OR away_elo_missing OR home_squad_rating_missing OR away_squad_rating_missing)
           IS TRUE AS limited_data
FROM published_forecasts
