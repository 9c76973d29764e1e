-- Every scored forecast beside its match.
SELECT run_id, game_id, match_date, league, home_team, away_team, result, prob_a, prob_d, prob_h, predicted, correct
FROM {{scored_forecasts}}
