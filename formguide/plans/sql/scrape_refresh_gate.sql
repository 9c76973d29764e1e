-- What a first refresh does to each dataset, and that a second does nothing.
WITH merged AS {{match_store_merge}},
tagged AS (
    SELECT 'before' AS tag, * FROM stored_matches
    UNION ALL SELECT 'after', * FROM merged
    UNION ALL SELECT 'added', * FROM (FROM merged EXCEPT ALL FROM stored_matches)
    UNION ALL SELECT 'removed', * FROM (FROM stored_matches EXCEPT ALL FROM merged)
), first_run AS (
    SELECT dataset,
           count(*) FILTER (tag = 'before') AS rows_before, count(*) FILTER (tag = 'after') AS rows_after,
           count(*) FILTER (tag = 'added') AS rows_added, count(*) FILTER (tag = 'removed') AS rows_removed
    FROM (VALUES ('played'), ('unplayed')) datasets(dataset)
    LEFT JOIN tagged ON (dataset = 'played') = (home_score IS NOT NULL AND away_score IS NOT NULL)
    GROUP BY dataset
)
SELECT 1 AS run_number, *, sum(rows_added + rows_removed) OVER () > 0 AS published FROM first_run
UNION ALL
SELECT 2, dataset, rows_after, rows_after, 0, 0, false FROM first_run
