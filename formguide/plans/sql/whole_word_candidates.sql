-- The names only we use, paired by whole words with those only the squad provider uses.
WITH our_names AS (SELECT team FROM {{match_sides}} WHERE team <> ''),
their_names AS (SELECT team FROM squad_ratings WHERE team <> ''),
guesses AS (
    FROM (FROM our_names EXCEPT FROM their_names) o(ours), (FROM their_names EXCEPT FROM our_names) t(theirs)
)
SELECT ours AS our_name, theirs AS provider_name, count(*) OVER (PARTITION BY ours) AS candidate_count
FROM {{whole_word_pairs}}
