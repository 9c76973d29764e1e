-- Every name in the alias dictionary with the group of names that it is linked to.
WITH RECURSIVE links AS (
    SELECT canonical AS one, alias AS other FROM {{alias_pairs}}
    UNION
    SELECT alias, canonical FROM {{alias_pairs}}
), reached(team_name, member) AS (
    SELECT one, one FROM links
    UNION
    SELECT team_name, other FROM reached JOIN links ON member = one
)
SELECT team_name, min(member) AS group_name, count(*) AS group_size,
       count(*) FILTER (member IN (SELECT team FROM {{match_sides}})) AS stored_teams
FROM reached
GROUP BY team_name
