SELECT time_bucket(INTERVAL 15 MINUTE, recorded_ts) AS window_start,
       upper(source_system) AS source_system, count(*) AS deliveries,
       count(DISTINCT (event_id, recorded_ts)) FILTER (event_id IS NOT NULL) AS messages
FROM raw_ed_events
WHERE recorded_ts IS NOT NULL
GROUP BY ALL
