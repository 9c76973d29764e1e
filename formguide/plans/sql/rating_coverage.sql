-- Per league and season, the played matches that lack a rating.
SELECT league, season, count(*) AS match_count,
       count(*) - count(home_elo) AS missing_home_elo, count(*) - count(away_elo) AS missing_away_elo,
       count(*) - count(home_squad_rating) AS missing_home_squad,
       count(*) - count(away_squad_rating) AS missing_away_squad,
       (count(home_elo) + count(away_elo)) / (2 * count(*)) AS elo_coverage,
       (count(home_squad_rating) + count(away_squad_rating)) / (2 * count(*)) AS squad_coverage
FROM {{rated_matches}}
WHERE home_score IS NOT NULL AND away_score IS NOT NULL
GROUP BY league, season
