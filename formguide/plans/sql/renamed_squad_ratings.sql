-- The scraped squad ratings under our team names.
SELECT coalesce(canonical, team) AS team, league, version_id, updated_on, overall
FROM squad_ratings LEFT JOIN {{alias_owners}} USING (team)
