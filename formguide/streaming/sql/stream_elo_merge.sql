-- However the rows land, the cache ends up as the batch merge leaves it.
FROM {{elo_history_merge}}
