-- The fully rated forecasts of one league, team pattern and date range.
SELECT game_id, league, match_date, home_team, away_team, prob_a, prob_d, prob_h
FROM {{called_forecasts}}
WHERE league = 'ALD-Crown League'
  AND (regexp_matches(home_team, 'rovers|ö', 'i') OR regexp_matches(away_team, 'rovers|ö', 'i'))
  AND match_date BETWEEN DATE '2026-10-15' AND DATE '2027-04-30'
  AND NOT limited_data
