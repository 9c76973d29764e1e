-- Each league's registered season months, and its matches outside them.
WITH documents AS (
    SELECT league, CASE WHEN json_valid(settings_json) THEN settings_json END AS settings,
           ['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'] AS months
    FROM competitions
), registry AS (
    SELECT league, true AS listed,
           CASE WHEN json_type(settings, 'source_name') = 'VARCHAR' THEN settings ->> 'source_name' END AS source_name,
           list_position(months, settings ->> 'season_start') AS start_month,
           list_position(months, settings ->> 'season_end') AS end_month
    FROM documents
)
SELECT league, listed IS NOT NULL AS registered, source_name, start_month, end_month, count(game_id) AS match_count,
       CASE WHEN start_month <= end_month
                THEN count(*) FILTER (month(match_date) NOT BETWEEN start_month AND end_month)
            WHEN start_month > end_month
                THEN count(*) FILTER (month(match_date) > end_month AND month(match_date) < start_month)
       END AS outside_months
FROM registry FULL JOIN stored_matches USING (league)
GROUP BY league, listed, source_name, start_month, end_month
