-- The review over the merged store and Elo cache, and whether each row differs from the stored one's.
WITH merged_store AS {{match_store_merge}},
merged_cache AS (SELECT team FROM elo_history UNION SELECT team FROM elo_feed),
earlier AS {{name_review_table}},
current AS (
    WITH stored_matches AS (FROM merged_store), elo_history AS (FROM merged_cache) FROM {{name_review_table}}
)
SELECT c.*, e.our_name IS NULL OR c.elo_guess IS DISTINCT FROM e.elo_guess
            OR c.squad_guess IS DISTINCT FROM e.squad_guess AS revised
FROM current c LEFT JOIN earlier e ON c.our_name = e.our_name
