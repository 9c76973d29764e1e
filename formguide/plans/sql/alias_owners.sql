-- The aliases that belong to exactly one club.
SELECT alias AS team, min(canonical) AS canonical FROM {{alias_pairs}} GROUP BY alias HAVING count(*) = 1
