-- Each league's table for the live season, with the points that the remaining matches are worth.
WITH games AS (
    SELECT * FROM stored_matches
    WHERE season = '2627' AND league IS NOT NULL
      AND game_id NOT IN (SELECT game_id FROM {{season_date_check}} WHERE problem LIKE 'too%')
), usable AS (
    SELECT * FROM published_forecasts
    WHERE prob_a BETWEEN 0 AND 1 AND prob_d BETWEEN 0 AND 1 AND prob_h BETWEEN 0 AND 1
      AND NOT isnan(prob_a + prob_d + prob_h)
), entries AS (
    SELECT g.league, home_team AS team, home_score::BIGINT - away_score AS margin, 3 * prob_h + prob_d AS expected
    FROM games g LEFT JOIN usable USING (game_id, home_team)
    UNION ALL
    SELECT g.league, away_team, away_score::BIGINT - home_score, 3 * prob_a + prob_d
    FROM games g LEFT JOIN usable USING (game_id, away_team)
), totals AS (
    SELECT league, team,
           count(margin) AS played_count,
           sum(CASE WHEN margin > 0 THEN 3 WHEN margin = 0 THEN 1 ELSE 0 END)::BIGINT AS points,
           count(*) - count(margin) AS remaining_count,
           count(expected) FILTER (margin IS NULL) AS forecast_count,
           points + sum(if(margin IS NULL, coalesce(expected, 1.5), 0)) AS projected_points
    FROM entries
    WHERE team != 'TBD'
    GROUP BY league, team
)
SELECT *, (rank() OVER (PARTITION BY league ORDER BY round(projected_points, 6) DESC))::INTEGER AS projected_rank
FROM totals
