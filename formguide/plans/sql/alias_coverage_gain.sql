-- Rated sides per league before and after reconciling provider names.
WITH our_history AS {{renamed_elo_history}},
our_squads AS {{renamed_squad_ratings}}
SELECT b.league, b.side_count, b.elo AS elo_before, a.elo AS elo_after, b.squad AS squad_before, a.squad AS squad_after
FROM {{rated_sides}} b
JOIN (WITH elo_history AS (FROM our_history), squad_ratings AS (FROM our_squads) FROM {{rated_sides}}) a
    ON a.league IS NOT DISTINCT FROM b.league
