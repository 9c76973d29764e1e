-- The similarity of the names "ours" and "theirs" in a table "pairs". The LCS is counted bit by
-- bit (Hyyrö, 2004), which here allows the shorter name up to 125 characters.
WITH fitted AS (
    SELECT ours, theirs, ours AS short, theirs AS long FROM pairs WHERE length(ours) <= length(theirs)
    UNION
    SELECT ours, theirs, theirs, ours FROM pairs WHERE length(theirs) <= length(ours)
), frames AS (
    SELECT ours, theirs, length(short) AS m, (1::HUGEINT << length(short)) - 1 AS ones,
           [list_sum([if(short[i] = long[j], 1::HUGEINT << (i - 1), 0) FOR i IN range(1, length(short) + 1)])
            FOR j IN range(1, length(long) + 1)] AS masks,
           unnest(range(2 - length(short), length(long) + 1)) AS start
    FROM fitted
    WHERE short <> ''
), scores AS (
    SELECT ours, theirs, masks[greatest(start, 1):start + m - 1] AS shown,
           200 * (m - bit_count(list_reduce(
               shown, lambda state, mask: ((state + (state & mask)) | (state - (state & mask))) & ones, ones
           ))) / (m + len(shown)) AS score
    FROM frames
)
SELECT ours, theirs, coalesce(max(score), 0) AS score
FROM pairs LEFT JOIN scores USING (ours, theirs)
GROUP BY ours, theirs
