-- The played and dated matches of the time split, with the training weights.
SELECT p.*, if(season = '2526', 'validation', 'train') AS split_name, weight
FROM {{played_matches}} p
LEFT JOIN (FROM {{recency_weights}} WHERE model_name = 'evaluation') USING (game_id)
WHERE match_date IS NOT NULL AND season IN ('2122', '2223', '2324', '2425', '2526')
