-- Per day and league, the distinct league lines and those that look corrupted.
WITH lines AS (
    SELECT DISTINCT ON (row_id) *,
           CASE WHEN regexp_full_match(season, '[0-9]{4}') THEN 2000 + season[:2]::INT END AS first_year
    FROM {{schedule_lines}}
    WHERE source = 'league'
)
SELECT scraped_at::DATE AS scrape_day, league, count(*) AS row_count, count(*) - count(game_id) AS no_game_id,
       count(score) FILTER (home_score IS NULL OR away_score IS NULL) AS unreadable_scores,
       count(*) FILTER (match_date NOT BETWEEN make_date(first_year, 6, 1) AND make_date(first_year + 1, 7, 31))
           AS out_of_season
FROM lines
GROUP BY ALL
