-- The six rating columns, flagged and filled.
WITH cells AS (
    FROM {{rated_matches}}
    UNPIVOT INCLUDE NULLS (known FOR measure IN (
        home_elo, away_elo, home_squad_rating, away_squad_rating, home_squad_delta, away_squad_delta
    ))
), by_league AS (
    SELECT *, coalesce(known, CASE WHEN league IS NOT NULL
                                   THEN favg(known) OVER (PARTITION BY measure, league, season) END) AS first_fill
    FROM cells
), filled AS (
    SELECT game_id, measure, known IS NULL AS missing,
           coalesce(first_fill, if(measure LIKE '%delta', 0, favg(first_fill) OVER (PARTITION BY measure))) AS value
    FROM by_league
), wide AS (
    SELECT game_id, map(list(measure), list(value)) AS v, map(list(measure), list(missing)) AS gap
    FROM filled GROUP BY game_id
)
SELECT game_id,
       v['home_elo'] - v['away_elo'] AS elo_diff, v['home_elo'] AS home_elo, v['away_elo'] AS away_elo,
       v['home_squad_rating'] - v['away_squad_rating'] AS squad_rating_diff,
       v['home_squad_rating'] AS home_squad_rating, v['away_squad_rating'] AS away_squad_rating,
       v['home_squad_delta'] - v['away_squad_delta'] AS squad_delta_diff,
       v['home_squad_delta'] AS home_squad_delta, v['away_squad_delta'] AS away_squad_delta,
       gap['home_elo'] AS home_elo_missing, gap['away_elo'] AS away_elo_missing,
       gap['home_squad_rating'] AS home_squad_rating_missing, gap['away_squad_rating'] AS away_squad_rating_missing,
       gap['home_squad_delta'] AS home_squad_delta_missing, gap['away_squad_delta'] AS away_squad_delta_missing
FROM wide
