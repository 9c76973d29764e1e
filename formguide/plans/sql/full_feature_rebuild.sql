-- The feature table after merging scrapes and fetched ratings and reconciling provider names.
WITH merged_store AS {{match_store_merge}},
our_history AS {{renamed_elo_history}},
our_squads AS {{renamed_squad_ratings}},
our_feed AS (
    SELECT row_id, coalesce(canonical, team) AS team, valid_from, elo
    FROM elo_feed LEFT JOIN {{alias_owners}} USING (team)
), merged_cache AS (
    WITH elo_history AS (FROM our_history), elo_feed AS (FROM our_feed)
    SELECT 0 AS row_id, * FROM {{elo_history_merge}}
)
FROM (
    WITH stored_matches AS (FROM merged_store), elo_history AS (FROM merged_cache), squad_ratings AS (FROM our_squads)
    FROM {{feature_table}}
)
