-- The weight of each training match for both standing models.
SELECT model_name, game_id, (max(match_date) OVER (PARTITION BY model_name) - match_date)::INT AS days_old,
       0.5 ** (days_old / 500) AS weight
FROM (SELECT *, unnest(['evaluation', 'production']) AS model_name FROM {{played_matches}})
WHERE match_date IS NOT NULL
  AND (season IN ('2122', '2223', '2324', '2425') OR season = '2526' AND model_name = 'production')
