-- The newest schedule line of each game.
SELECT *
FROM {{schedule_lines}}
WHERE game_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY scraped_at DESC, source, row_id DESC) = 1
