-- The ten earliest forecasts of the five main leagues.
SELECT row_number() OVER (ORDER BY match_date NULLS LAST, game_id)::INT AS fixture_rank,
       game_id, match_date, league, home_team, away_team, prob_a, prob_d, prob_h, predicted
FROM {{called_forecasts}}
WHERE league IN ('ALD-Crown League', 'BRV-Liga Solana', 'CSK-Ligue Azure', 'DUV-Hochklasse', 'ELM-Serie Aurea')
QUALIFY fixture_rank <= 10
