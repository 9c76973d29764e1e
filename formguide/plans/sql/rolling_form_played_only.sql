-- Both sides' form over their last five played matches.
WITH entries AS (
    SELECT *, sum(played::INT) OVER (PARTITION BY team ORDER BY match_number) - played::INT AS played_before
    FROM {{team_entries}}
), form AS (
    SELECT e.game_id, e.side, avg(p.points) AS pts, avg(p.goals_for::BIGINT - p.goals_against) AS gd
    FROM (SELECT *, unnest(range(played_before::BIGINT - 5, played_before::BIGINT)) AS wanted FROM entries) e
    JOIN entries p ON p.team = e.team AND p.played AND p.played_before = e.wanted
    GROUP BY ALL
)
FROM {{form_by_match}}
