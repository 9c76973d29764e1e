-- Teams without a provider's ratings and its free spellings, paired off by a walk over the close
-- pairs that takes each whose two names are still unused.
WITH RECURSIVE our_names AS (SELECT DISTINCT team AS ours FROM {{match_sides}} WHERE team <> ''),
spellings AS (
    SELECT DISTINCT * FROM (
        SELECT 'elo' AS provider, team AS theirs FROM {{renamed_elo_history}}
        UNION ALL
        SELECT 'squad', team FROM {{renamed_squad_ratings}}
    )
    WHERE theirs <> ''
), pairs AS MATERIALIZED (
    SELECT provider, ours, theirs
    FROM our_names, spellings offered
    WHERE NOT EXISTS (FROM spellings WHERE provider = offered.provider AND theirs = ours)
      AND theirs NOT IN (FROM our_names)
      AND theirs NOT IN (SELECT unnest([canonical, alias]) FROM {{alias_pairs}})
), close_pairs AS MATERIALIZED (
    SELECT *,
           count(*) OVER (PARTITION BY provider, ours) + count(*) OVER (PARTITION BY provider, theirs) - 2 AS rival_count,
           row_number() OVER (
               PARTITION BY provider
               ORDER BY score DESC, abs(length(ours) - length(theirs)), md5(concat_ws(chr(9), provider, ours, theirs))
           ) AS place
    FROM pairs JOIN {{scored_pairs}} USING (ours, theirs)
    WHERE score >= 90
), walk AS (
    SELECT DISTINCT provider, 0::BIGINT AS place, false AS taken, []::VARCHAR[] AS used FROM close_pairs
    UNION ALL
    SELECT c.provider, c.place, NOT list_has_any(used, [ours, theirs]),
           if(list_has_any(used, [ours, theirs]), used, used || [ours, theirs])
    FROM walk w JOIN close_pairs c ON c.provider = w.provider AND c.place = w.place + 1
)
SELECT provider, ours AS our_name, theirs AS spelling, score, rival_count
FROM close_pairs JOIN walk USING (provider, place)
WHERE taken
