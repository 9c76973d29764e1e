-- The usable hold-out forecasts of played matches, with their pick and loss.
SELECT *, [prob_a, prob_d, prob_h] AS chances, list_max(chances) AS confidence,
       ['A', 'D', 'H'][list_position(chances, confidence)] AS predicted, predicted = result AS correct,
       -ln(least(greatest(chances[list_position(['A', 'D', 'H'], result)], 2 ** -52), 1 - 2 ** -52)) AS loss
FROM holdout_forecasts JOIN {{played_matches}} USING (game_id)
WHERE prob_a BETWEEN 0 AND 1 AND prob_d BETWEEN 0 AND 1 AND prob_h BETWEEN 0 AND 1
  AND NOT isnan(prob_a + prob_d + prob_h)
