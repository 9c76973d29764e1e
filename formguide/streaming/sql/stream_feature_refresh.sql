-- The feature table over the merged store and the merged Elo cache.
WITH merged_store AS {{match_store_merge}},
merged_cache AS (SELECT 0 AS row_id, * FROM {{elo_history_merge}})
FROM (WITH stored_matches AS (FROM merged_store), elo_history AS (FROM merged_cache) FROM {{feature_table}})
