SELECT source_system, arrival_ts::DATE AS arrival_date, measure, count(*) AS attendances,
       avg(mins) AS mean_mins, list(mins ORDER BY mins)[(count(*) + 1) // 2] AS median_mins,
       list(mins ORDER BY mins)[(95 * count(*) + 99) // 100] AS p95_mins, max(mins) AS max_mins
FROM ${plausible_durations}
GROUP BY ALL
