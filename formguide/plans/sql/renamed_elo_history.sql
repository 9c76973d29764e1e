-- The Elo cache under our team names.
SELECT row_id, coalesce(canonical, team) AS team, valid_from, elo
FROM elo_history LEFT JOIN {{alias_owners}} USING (team)
