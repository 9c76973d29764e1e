-- The numbered cards of three searches.
WITH cards AS (
    SELECT c.*, match_date, home_team, away_team
    FROM {{fixture_cards}} c JOIN published_forecasts USING (game_id)
    WHERE match_date IS NOT NULL
), found AS (
    SELECT 'default' AS search_name, * FROM cards
    UNION ALL
    SELECT 'team', * FROM cards
    WHERE (regexp_matches(home_team, 'united|ü', 'i') OR regexp_matches(away_team, 'united|ü', 'i'))
      AND match_date BETWEEN DATE '2026-10-15' AND DATE '2027-04-30'
    UNION ALL
    SELECT 'cup', * FROM cards WHERE league = 'INT-Meridian Cup' AND NOT limited_data
)
SELECT search_name, game_id, row_number() OVER (PARTITION BY search_name ORDER BY match_date, game_id) AS card_number,
       count(*) OVER (PARTITION BY search_name) AS fixtures_shown,
       match_date, title, league, date_label, home_pct, draw_pct, away_pct, limited_data
FROM found
