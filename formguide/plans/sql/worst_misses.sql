-- Each model run's ten most confident wrong picks.
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY confidence DESC, game_id)::INT AS miss_rank,
       game_id, match_date, home_team, away_team, result, predicted, confidence
FROM {{scored_forecasts}}
WHERE NOT correct
QUALIFY miss_rank <= 10
