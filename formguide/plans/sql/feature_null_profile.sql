-- The missing values in each column of the feature tables.
WITH gaps AS (
    SELECT dataset, COLUMNS(* EXCLUDE (dataset, home_xg, away_xg)) IS NULL,
           isnan(home_xg) IS NOT FALSE AS home_xg, isnan(away_xg) IS NOT FALSE AS away_xg
    FROM {{feature_table}}
)
SELECT dataset, column_name, count(*) AS row_count, count(*) FILTER (missing) AS missing_count,
       avg(missing::INT) AS missing_share
FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE (dataset)) INTO NAME column_name VALUE missing)
GROUP BY dataset, column_name
