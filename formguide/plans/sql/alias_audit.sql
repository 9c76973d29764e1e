-- Each alias pair with its similarity and the other claims on its alias.
WITH pairs AS (SELECT canonical AS ours, alias AS theirs FROM {{alias_pairs}})
SELECT ours AS canonical, theirs AS alias, score AS similarity, count(*) OVER (PARTITION BY theirs) AS alias_owners,
       theirs <> ours AND theirs IN (SELECT ours FROM pairs) AS alias_is_canonical
FROM {{scored_pairs}}
