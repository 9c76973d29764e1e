-- The stored matches, each with the dataset that it is exported to.
SELECT *, if(home_score IS NOT NULL AND away_score IS NOT NULL, 'played', 'unplayed') AS dataset
FROM stored_matches
