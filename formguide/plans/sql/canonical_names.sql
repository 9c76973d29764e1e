-- What the alias dictionary makes of each provider spelling.
WITH spellings AS (
    SELECT provider, team, count(*) AS row_count
    FROM (SELECT 'elo' AS provider, team FROM elo_history UNION ALL SELECT 'squad', team FROM squad_ratings)
    WHERE team IS NOT NULL
    GROUP BY provider, team
)
SELECT provider, team, if(count(canonical) = 1, min(canonical), team) AS canonical_team,
       CASE count(canonical) WHEN 0 THEN 'unlisted' WHEN 1 THEN 'mapped' ELSE 'ambiguous' END AS status, row_count
FROM spellings LEFT JOIN {{alias_pairs}} ON alias = team
GROUP BY provider, team, row_count
