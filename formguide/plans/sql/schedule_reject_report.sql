-- Schedule lines and games per outcome.
SELECT source, season, outcome, count(*) AS row_count, count(DISTINCT game_id) AS game_count
FROM {{schedule_lines}}
GROUP BY ALL
