-- The teams whose entries or ratings the feeds change, and the first day that this bears on.
WITH differing AS (
    (FROM stored_matches EXCEPT FROM {{match_store_merge}})
    UNION ALL
    (FROM {{match_store_merge}} EXCEPT FROM stored_matches)
), changes AS (
    SELECT unnest([home_team, away_team]) AS team, game_id, match_date AS day
    FROM differing
    WHERE season IN ('2122', '2223', '2324', '2425', '2526', '2627')
    UNION ALL
    SELECT team, NULL, valid_from FROM {{elo_history_merge}} WHERE origin = 'feed'
)
SELECT team, count(DISTINCT game_id) AS changed_games, count(*) - count(game_id) AS changed_ratings,
       min(day) AS affected_from
FROM changes
WHERE team IS NOT NULL AND day IS NOT NULL
GROUP BY team
