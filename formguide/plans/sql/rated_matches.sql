-- Every match with its six rating columns, before any filling.
SELECT s.*, home_elo, away_elo FROM {{squad_enrich}} s JOIN {{elo_asof_enrich}} USING (game_id)
