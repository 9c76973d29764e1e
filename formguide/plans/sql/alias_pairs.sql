-- The distinct pairs of the alias dictionary.
SELECT DISTINCT * FROM (SELECT canonical, unnest(aliases) AS alias FROM team_aliases) WHERE alias <> ''
