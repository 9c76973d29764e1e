-- The alias pairs, numbered within their canonical name.
SELECT *, row_number() OVER (PARTITION BY canonical ORDER BY alias)::INT AS alias_order FROM {{alias_pairs}}
