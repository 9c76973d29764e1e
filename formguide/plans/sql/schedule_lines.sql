-- Every raw schedule line with its scores and its outcome.
WITH lines AS (
    SELECT 'league' AS source, * FROM league_schedule
    UNION ALL BY NAME
    SELECT 'cup' AS source, * FROM cup_schedule
), pieces AS (
    SELECT *, trim(split_part(score, '–', 1), ' ') AS home, trim(split_part(score, '–', 2), ' ') AS away
    FROM lines
), scored AS (
    SELECT *,
           CASE WHEN regexp_full_match(home, '[0-9]{1,9}') THEN home::INT END AS home_score,
           CASE WHEN regexp_full_match(away, '[0-9]{1,9}') THEN away::INT END AS away_score
    FROM pieces
)
SELECT * EXCLUDE (home, away),
       CASE WHEN source = 'league' AND season NOT IN ('2122', '2223', '2324', '2425', '2526', '2627')
                THEN 'wrong_season'
            WHEN home_score IS NOT NULL AND away_score IS NOT NULL THEN 'played'
            WHEN home_score IS NULL AND season = '2627' THEN 'unplayed'
            WHEN score IS NULL THEN 'no_score'
            WHEN (home_score IS NULL) <> (away_score IS NULL) THEN 'half_score'
            ELSE 'unreadable_score' END AS outcome
FROM scored
