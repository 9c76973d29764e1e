-- The squad rating releases from June 2021 to 30 days after 2 November 2026.
WITH typed AS (
    SELECT version_id, edition,
           CASE WHEN regexp_full_match(updated_on, ' *[A-Za-z]{3} [0-9]{1,2}, [0-9]{4} *')
                THEN try_strptime(trim(updated_on), '%b %d, %Y')::DATE END AS updated_on
    FROM squad_versions
)
SELECT *, row_number() OVER (ORDER BY updated_on, version_id)::INT AS release_order,
       (SELECT count(*) FROM squad_ratings r WHERE r.version_id = typed.version_id) AS rating_rows
FROM typed
WHERE updated_on BETWEEN DATE '2021-06-01' AND DATE '2026-12-02'
