SELECT * FROM {{canonical_names}}
WHERE canonical_team NOT IN (SELECT team FROM {{team_universe}})
