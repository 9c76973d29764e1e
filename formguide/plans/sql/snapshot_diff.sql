-- The games that differ between the stored and the merged matches.
WITH compared AS (
    SELECT coalesce(o.game_id, n.game_id) AS game_id,
           CASE WHEN o.game_id IS NULL THEN 'added' WHEN n.game_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           CASE WHEN o.game_id = n.game_id THEN concat_ws(',',
               CASE WHEN o.league IS DISTINCT FROM n.league THEN 'league' END,
               CASE WHEN o.season IS DISTINCT FROM n.season THEN 'season' END,
               CASE WHEN o.match_date IS DISTINCT FROM n.match_date THEN 'match_date' END,
               CASE WHEN o.home_team IS DISTINCT FROM n.home_team THEN 'home_team' END,
               CASE WHEN o.away_team IS DISTINCT FROM n.away_team THEN 'away_team' END,
               CASE WHEN o.home_score IS DISTINCT FROM n.home_score THEN 'home_score' END,
               CASE WHEN o.away_score IS DISTINCT FROM n.away_score THEN 'away_score' END,
               CASE WHEN o.home_xg IS DISTINCT FROM n.home_xg THEN 'home_xg' END,
               CASE WHEN o.away_xg IS DISTINCT FROM n.away_xg THEN 'away_xg' END) END AS changed_columns,
           CASE WHEN (o.home_score = o.away_score) IS NOT NULL THEN 'played'
                WHEN o.game_id IS NOT NULL THEN 'unplayed' END AS old_status,
           CASE WHEN (n.home_score = n.away_score) IS NOT NULL THEN 'played'
                WHEN n.game_id IS NOT NULL THEN 'unplayed' END AS new_status
    FROM stored_matches o FULL JOIN {{match_store_merge}} n ON o.game_id = n.game_id
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
