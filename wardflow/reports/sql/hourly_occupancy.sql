WITH stays AS (
    FROM ${attendance_outcomes} WHERE source_system IS NOT NULL AND departure_ts > arrival_ts
),
hours AS (
    SELECT source_system,
           unnest(range(TIMESTAMP '2026-03-02', TIMESTAMP '2026-04-30 18:00:00', INTERVAL 1 HOUR))
               AS hour_start
    FROM (SELECT DISTINCT source_system FROM stays)
),
-- The number present is greatest either when the hour starts or when someone arrives.
instants AS (
    SELECT source_system, hour_start AS instant FROM hours
    UNION SELECT source_system, arrival_ts FROM stays
),
census AS (
    SELECT i.source_system, date_trunc('hour', instant) AS hour_start, instant,
           count(s.attendance_id) AS present
    FROM instants i
    LEFT JOIN stays s
           ON s.source_system = i.source_system AND arrival_ts <= instant AND instant < departure_ts
    GROUP BY ALL
)
SELECT source_system, hour_start,
       (SELECT count(*) FROM stays s
        WHERE s.source_system = h.source_system AND date_trunc('hour', arrival_ts) = h.hour_start
       ) AS arrivals,
       (SELECT count(*) FROM stays s
        WHERE s.source_system = h.source_system AND date_trunc('hour', departure_ts) = h.hour_start
       ) AS departures,
       max(present) FILTER (instant = hour_start) AS present_at_start, max(present) AS peak_present
FROM hours h JOIN census USING (source_system, hour_start)
GROUP BY h.source_system, h.hour_start
