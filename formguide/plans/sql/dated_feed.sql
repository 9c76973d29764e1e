-- The fetched Elo rows that have a team and a readable date.
SELECT *
FROM (
    SELECT row_id, team,
           try_cast(regexp_extract(valid_from, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS valid_from, elo
    FROM elo_feed
)
WHERE team IS NOT NULL AND valid_from IS NOT NULL
