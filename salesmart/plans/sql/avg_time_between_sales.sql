m AS (SELECT year, moment FROM dated WHERE moment IS NOT NULL),
gaps AS (SELECT year, date_diff('second', moment, LEAD(moment) OVER (ORDER BY moment)) AS gap FROM m),
means AS (SELECT year, AVG(CAST(gap AS DOUBLE)) AS actual_time_taken FROM gaps GROUP BY year)
SELECT year, actual_time_taken FROM means ORDER BY actual_time_taken DESC NULLS FIRST, year LIMIT 5
