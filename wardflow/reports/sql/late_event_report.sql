WITH timed AS (FROM ${stage_events} WHERE event_ts IS NOT NULL AND recorded_ts IS NOT NULL),
assessed AS (
    SELECT source_system, event_type, date_diff('minute', event_ts, recorded_ts) AS mins,
           EXISTS (FROM timed o
                   WHERE o.attendance_id = e.attendance_id AND o.event_ts > e.event_ts
                     AND o.recorded_ts < e.recorded_ts) AS overtaken
    FROM timed e
)
SELECT source_system, event_type, count(*) AS event_count,
       count(*) FILTER (overtaken) AS out_of_order,
       list(mins ORDER BY mins)[(count(*) + 1) // 2] AS median_lag_mins,
       list(mins ORDER BY mins)[(95 * count(*) + 99) // 100] AS p95_lag_mins,
       max(mins) AS max_lag_mins
FROM assessed
GROUP BY ALL
