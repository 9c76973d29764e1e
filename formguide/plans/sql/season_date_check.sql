-- The matches whose date cannot belong to their season.
WITH years AS (
    SELECT *, CASE WHEN regexp_full_match(season, '[0-9]{4}') THEN 2000 + season[:2]::INT END AS first_year
    FROM stored_matches
)
SELECT game_id, league, season, match_date,
       make_date(first_year, 6, 1) AS season_start, make_date(first_year + 1, 7, 31) AS season_end,
       CASE WHEN first_year IS NULL THEN 'bad_season' WHEN match_date IS NULL THEN 'no_date'
            WHEN match_date < season_start THEN 'too_early' WHEN match_date > season_end THEN 'too_late' END AS problem
FROM years
WHERE problem IS NOT NULL
