-- The Elo cache with the whole feed merged in.
SELECT team, valid_from, CASE WHEN isfinite(elo) THEN elo END AS elo, origin
FROM (SELECT *, 'history' AS origin FROM elo_history UNION ALL SELECT *, 'feed' FROM {{dated_feed}})
WHERE team IS NOT NULL AND valid_from IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY team, valid_from ORDER BY origin DESC, row_id) = 1
