-- The size, class shares, dates and weights of each split.
SELECT split_name, count(*) AS match_count, avg((result = 'H')::INT) AS share_h,
       avg((result = 'D')::INT) AS share_d, avg((result = 'A')::INT) AS share_a,
       min(match_date) AS first_date, max(match_date) AS last_date, min(weight) AS min_weight, max(weight) AS max_weight
FROM {{split_matches}}
GROUP BY split_name
