-- Forecast quality per model run, with and without all four ratings.
SELECT run_id, home_elo + away_elo + home_squad_rating + away_squad_rating IS NULL AS limited_data,
       count(*) AS forecast_count, avg(correct::INT) AS accuracy, avg(loss) AS log_loss
FROM {{scored_forecasts}} JOIN {{rated_matches}} USING (game_id)
GROUP BY ALL
