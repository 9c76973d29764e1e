-- The matches with both scores, and their result.
SELECT *, CASE WHEN home_score > away_score THEN 'H' WHEN home_score = away_score THEN 'D' ELSE 'A' END AS result
FROM stored_matches
WHERE home_score IS NOT NULL AND away_score IS NOT NULL
