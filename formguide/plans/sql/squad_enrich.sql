-- Every match with both sides' squad rating and its latest change.
WITH snapshots AS (
    SELECT * FROM {{squad_rating_delta}}
    QUALIFY row_number() OVER (
        PARTITION BY team, updated_on
        ORDER BY version_id DESC, rating DESC NULLS LAST, delta = 0 DESC NULLS LAST
    ) = 1
)
SELECT m.*, h.rating AS home_squad_rating, h.delta AS home_squad_delta,
       a.rating AS away_squad_rating, a.delta AS away_squad_delta
FROM stored_matches m
ASOF LEFT JOIN snapshots h ON m.home_team = h.team AND m.match_date >= h.updated_on
ASOF LEFT JOIN snapshots a ON m.away_team = a.team AND m.match_date >= a.updated_on
