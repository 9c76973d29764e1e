-- Each team's form over its five latest results.
WITH results AS (
    SELECT *, row_number() OVER (PARTITION BY team ORDER BY match_number DESC) <= 5 AS recent
    FROM {{team_entries}}
    WHERE played
)
SELECT team, count(*) AS played_count, max(match_date) AS last_played, avg(points) FILTER (recent) AS form_pts,
       avg(goals_for::BIGINT - goals_against) FILTER (recent) AS form_gd
FROM results
GROUP BY team
