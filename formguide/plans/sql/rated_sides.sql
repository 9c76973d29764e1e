-- Per league, the sides and how many of them have each rating.
SELECT league, 2 * count(*) AS side_count, count(home_elo) + count(away_elo) AS elo,
       count(home_squad_rating) + count(away_squad_rating) AS squad
FROM {{rated_matches}}
GROUP BY league
