-- Every game after merging only the sound pages, as misdated, a duplicate or kept.
WITH bad_pages AS (FROM {{corrupted_page_trace}} WHERE whole_page),
sound_league AS (
    FROM league_schedule s ANTI JOIN bad_pages p
    ON p.source = 'league' AND (s.scraped_at, s.league, s.season) IS NOT DISTINCT FROM (p.scraped_at, p.league, p.season)
), sound_cup AS (
    FROM cup_schedule s ANTI JOIN bad_pages p
    ON p.source = 'cup' AND (s.scraped_at, s.league, s.season) IS NOT DISTINCT FROM (p.scraped_at, p.league, p.season)
), merged AS (
    WITH league_schedule AS (FROM sound_league), cup_schedule AS (FROM sound_cup) FROM {{match_store_merge}}
), misdated AS (
    WITH stored_matches AS (FROM merged)
    SELECT game_id, problem FROM {{season_date_check}} WHERE problem IN ('too_early', 'too_late')
), duplicates AS (
    WITH stored_matches AS (FROM merged ANTI JOIN misdated USING (game_id))
    SELECT game_id, original_game_id FROM {{duplicate_games}}
)
SELECT merged.*,
       CASE WHEN problem IS NOT NULL THEN 'misdated' WHEN original_game_id IS NOT NULL THEN 'duplicate'
            ELSE 'kept' END AS status,
       original_game_id
FROM merged LEFT JOIN misdated USING (game_id) LEFT JOIN duplicates USING (game_id)
