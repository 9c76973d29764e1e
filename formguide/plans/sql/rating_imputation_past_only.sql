-- Both sides' Elo, filled from strictly earlier matches.
WITH means AS (
    SELECT game_id, home_elo, away_elo,
           CASE WHEN match_date IS NOT NULL AND league IS NOT NULL THEN avg(home_elo) OVER own END AS home_league,
           CASE WHEN match_date IS NOT NULL AND league IS NOT NULL THEN avg(away_elo) OVER own END AS away_league,
           CASE WHEN match_date IS NOT NULL THEN avg(home_elo) OVER every END AS home_overall,
           CASE WHEN match_date IS NOT NULL THEN avg(away_elo) OVER every END AS away_overall
    FROM stored_matches JOIN {{elo_asof_enrich}} USING (game_id)
    WINDOW own AS (PARTITION BY league, season ORDER BY match_date NULLS LAST
                   RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
           every AS (ORDER BY match_date NULLS LAST RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT game_id,
       coalesce(home_elo, home_league, home_overall) AS home_elo,
       coalesce(away_elo, away_league, away_overall) AS away_elo,
       CASE WHEN means.home_elo IS NOT NULL THEN 'known' WHEN home_league IS NOT NULL THEN 'league'
            WHEN home_overall IS NOT NULL THEN 'overall' ELSE 'none' END AS home_basis,
       CASE WHEN means.away_elo IS NOT NULL THEN 'known' WHEN away_league IS NOT NULL THEN 'league'
            WHEN away_overall IS NOT NULL THEN 'overall' ELSE 'none' END AS away_basis
FROM means
