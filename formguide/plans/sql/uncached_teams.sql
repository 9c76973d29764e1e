-- The teams without a dated row in the Elo cache.
SELECT team, count(*) AS appearances, EXISTS (FROM elo_feed f WHERE f.team = s.team) AS in_feed
FROM {{match_sides}} s
WHERE team IS NOT NULL AND NOT EXISTS (FROM elo_history h WHERE h.team = s.team AND valid_from IS NOT NULL)
GROUP BY team
