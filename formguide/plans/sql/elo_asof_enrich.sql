-- Both sides' Elo as of match day.
WITH ratings AS (
    SELECT team, valid_from, CASE WHEN isfinite(elo) THEN elo END AS elo
    FROM elo_history
    WHERE team IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY team, valid_from ORDER BY row_id) = 1
)
SELECT game_id, h.valid_from AS home_elo_date, a.valid_from AS away_elo_date,
       h.elo AS home_elo, a.elo AS away_elo, h.elo - a.elo AS elo_diff
FROM stored_matches m
ASOF LEFT JOIN ratings h ON m.home_team = h.team AND m.match_date >= h.valid_from
ASOF LEFT JOIN ratings a ON m.away_team = a.team AND m.match_date >= a.valid_from
