-- Each team name's closest spelling at both providers.
WITH our_names AS (SELECT DISTINCT team AS ours FROM {{match_sides}} WHERE team <> ''),
spellings AS (
    SELECT 'elo' AS provider, team AS theirs FROM elo_history WHERE team <> ''
    UNION
    SELECT 'squad', team FROM squad_ratings WHERE team <> ''
), pairs AS (
    SELECT provider, ours, theirs
    FROM our_names, spellings
    QUALIFY ours = theirs OR NOT bool_or(ours = theirs) OVER (PARTITION BY provider, ours)
), best AS (
    FROM pairs JOIN {{scored_pairs}} USING (ours, theirs)
    QUALIFY row_number() OVER (
        PARTITION BY provider, ours ORDER BY score DESC, abs(length(ours) - length(theirs)), theirs
    ) = 1
)
SELECT ours AS our_name, e.theirs AS elo_guess, e.score AS elo_score, s.theirs AS squad_guess, s.score AS squad_score
FROM our_names
LEFT JOIN (FROM best WHERE provider = 'elo') e USING (ours)
LEFT JOIN (FROM best WHERE provider = 'squad') s USING (ours)
