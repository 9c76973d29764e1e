-- Result shares overall, per season and per league.
SELECT CASE grouping(season, league) WHEN 1 THEN 'season' WHEN 2 THEN 'league' ELSE 'overall' END AS breakdown,
       coalesce(season, league) AS group_value, outcome AS result,
       count(*) FILTER (p.result = outcome) AS match_count, avg((p.result = outcome)::INT) AS result_share
FROM (SELECT *, unnest(['A', 'D', 'H']) AS outcome FROM {{played_matches}}) p
GROUP BY GROUPING SETS ((outcome), (outcome, season), (outcome, league))
