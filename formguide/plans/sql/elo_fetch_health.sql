-- Per day of fetching, the rows and teams that came in, and those of no use.
WITH fetched AS (
    SELECT DISTINCT row_id, fetched_at::DATE AS fetch_day, team,
           row_id IN (SELECT row_id FROM {{dated_feed}} WHERE isfinite(elo)) AS usable
    FROM elo_feed
)
SELECT fetch_day, count(*) AS row_count, count(*) FILTER (NOT usable) AS unusable_rows,
       count(DISTINCT team) AS team_count, team_count - count(DISTINCT team) FILTER (usable) AS failed_teams
FROM fetched
GROUP BY fetch_day
