-- The stored matches of the valid seasons against the rows of the feature tables.
WITH expected AS (
    SELECT if(home_score IS NULL OR away_score IS NULL, 'to_predict', 'training') AS dataset, game_id
    FROM stored_matches
    WHERE season IN ('2122', '2223', '2324', '2425', '2526', '2627')
), built AS (SELECT dataset, game_id FROM {{feature_table}})
SELECT dataset, count(*) FILTER (kind = 'expected') AS expected_rows, count(*) FILTER (kind = 'built') AS built_rows,
       count(*) FILTER (kind = 'lost') AS lost_rows, count(*) FILTER (kind = 'extra') AS extra_rows
FROM (
    SELECT dataset, 'expected' AS kind FROM expected
    UNION ALL SELECT dataset, 'built' FROM built
    UNION ALL SELECT dataset, 'lost' FROM (FROM expected EXCEPT ALL FROM built)
    UNION ALL SELECT dataset, 'extra' FROM (FROM built EXCEPT ALL FROM expected)
)
GROUP BY dataset
