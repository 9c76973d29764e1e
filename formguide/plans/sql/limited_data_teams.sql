-- The teams that lack a rating for some of their dated fixtures.
WITH sides AS (
    SELECT team, s.match_date, if(side = 'home', home_elo, away_elo) AS elo,
           if(side = 'home', home_squad_rating, away_squad_rating) AS squad_rating
    FROM {{team_entries}} s JOIN {{rated_matches}} USING (game_id)
    WHERE NOT played
)
SELECT team, count(*) AS appearances, count(*) - count(elo) AS without_elo,
       count(*) - count(squad_rating) AS without_squad_rating,
       min(match_date) FILTER (elo + squad_rating IS NULL) AS first_unrated_date
FROM sides
GROUP BY team
HAVING without_elo + without_squad_rating > 0
