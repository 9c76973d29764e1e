-- Each league's validation matches, forecast with the shares of the results in training.
WITH shares AS (
    SELECT result, count(*) / sum(count(*)) OVER () AS share
    FROM {{split_matches}}
    WHERE split_name = 'train'
    GROUP BY result
), judged AS (
    SELECT *, (SELECT result FROM shares ORDER BY share DESC, result LIMIT 1) AS majority_class
    FROM {{split_matches}}
    LEFT JOIN shares USING (result)
    WHERE split_name = 'validation'
)
SELECT league, majority_class, count(*) AS validation_rows, avg((result = majority_class)::INT) AS accuracy,
       avg(-ln(least(greatest(coalesce(share, 0), 2 ** -52), 1 - 2 ** -52))) AS log_loss
FROM judged
WHERE majority_class IS NOT NULL
GROUP BY league, majority_class
