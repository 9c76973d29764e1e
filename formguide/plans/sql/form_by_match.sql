-- A table "form" with one row per side, laid out as one row per match with neutral defaults.
SELECT m.game_id,
       coalesce(h.pts, 1.5) - coalesce(a.pts, 1.5) AS form_pts_diff,
       coalesce(h.pts, 1.5) AS home_form_pts, coalesce(a.pts, 1.5) AS away_form_pts,
       coalesce(h.gd, 0) - coalesce(a.gd, 0) AS form_gd_diff,
       coalesce(h.gd, 0) AS home_form_gd, coalesce(a.gd, 0) AS away_form_gd
FROM stored_matches m
LEFT JOIN (FROM form WHERE side = 'home') h ON h.game_id = m.game_id
LEFT JOIN (FROM form WHERE side = 'away') a ON a.game_id = m.game_id
