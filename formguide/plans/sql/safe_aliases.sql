-- The distinct pairs that triage accepts.
SELECT DISTINCT canonical, alias
FROM (SELECT our_name AS canonical, unnest([elo_alias, squad_alias]) AS alias FROM {{alias_triage}})
WHERE alias IS NOT NULL
