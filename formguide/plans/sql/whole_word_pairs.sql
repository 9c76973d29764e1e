-- The rows of a table "guesses" where "ours" or "theirs" contains the other as whole words.
-- DuckDB's lower() lacks Unicode's rule that a sigma at the end of a word becomes 'ς'.
SELECT * EXCLUDE (a, b)
FROM (
    SELECT *, lower(regexp_replace(ours, '(\pL)Σ($|\PL)', '\1ς\2', 'g')) AS a,
           lower(regexp_replace(theirs, '(\pL)Σ($|\PL)', '\1ς\2', 'g')) AS b
    FROM guesses
)
WHERE CASE WHEN contains(a, b) THEN regexp_matches(a, '(^|[^\pL\pN_])' || regexp_escape(b) || '($|[^\pL\pN_])')
           WHEN contains(b, a) THEN regexp_matches(b, '(^|[^\pL\pN_])' || regexp_escape(a) || '($|[^\pL\pN_])')
      END
