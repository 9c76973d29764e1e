-- The scraped pages on which most dates lie outside the page's season.
WITH lines AS (
    SELECT *, CASE WHEN regexp_full_match(season, '[0-9]{4}') THEN 2000 + season[:2]::INT END AS first_year
    FROM {{schedule_lines}}
    WHERE match_date IS NOT NULL
)
SELECT source, scraped_at, league, season, count(DISTINCT row_id) AS dated_lines,
       count(DISTINCT row_id) FILTER (
           match_date NOT BETWEEN make_date(first_year, 6, 1) AND make_date(first_year + 1, 7, 31)
       ) AS misdated_lines,
       min(match_date) AS first_date, max(match_date) AS last_date, misdated_lines = dated_lines AS whole_page
FROM lines
GROUP BY source, scraped_at, league, season
HAVING misdated_lines / dated_lines > 0.5
