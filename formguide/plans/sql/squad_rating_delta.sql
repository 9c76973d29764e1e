-- The typed squad ratings, each with its change since the one before.
WITH typed AS (
    SELECT team, version_id,
           CASE WHEN regexp_full_match(updated_on, ' *[A-Za-z]{3} [0-9]{1,2}, [0-9]{4} *')
                THEN try_strptime(trim(updated_on), '%b %d, %Y')::DATE END AS updated_on,
           CASE WHEN regexp_full_match(overall, ' *[0-9]+(\.[0-9]+)? *') THEN overall::DOUBLE END AS rating
    FROM squad_ratings
)
SELECT *, lag(rating) OVER history AS previous_rating, rating - lag(rating) OVER history AS delta
FROM typed
WHERE team IS NOT NULL AND updated_on IS NOT NULL
WINDOW history AS (PARTITION BY team ORDER BY updated_on, version_id, rating NULLS FIRST)
