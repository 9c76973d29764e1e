-- Per league, how the published forecasts fare against the newest scraped results.
WITH results AS (
    SELECT game_id, sign(home_score - away_score) + 2 AS class FROM {{newest_lines}} WHERE outcome = 'played'
)
SELECT league, count(*) AS settled_count, avg((predicted_argmax = ['A', 'D', 'H'][class])::INT) AS accuracy,
       avg(-ln(least(greatest(chances[class], 2 ** -52), 1 - 2 ** -52))) AS log_loss
FROM {{called_forecasts}} JOIN results USING (game_id)
WHERE chances IS NOT NULL
GROUP BY league
