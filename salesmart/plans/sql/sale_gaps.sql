m AS (SELECT date_uuid, moment FROM dated WHERE moment IS NOT NULL),
n AS (SELECT date_uuid, moment, LEAD(moment) OVER (ORDER BY moment, date_uuid) AS next_moment FROM m)
SELECT date_uuid, moment, next_moment, date_diff('second', moment, next_moment) AS gap_seconds FROM n
