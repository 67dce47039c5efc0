SELECT upper(source_system) AS source_system,
       max(recorded_ts) FILTER (recorded_ts <= '2026-04-30 18:00:00') AS last_recorded_ts,
       max(ingestion_ts) AS last_loaded_ts,
       date_diff('minute', last_loaded_ts, TIMESTAMP '2026-04-30 18:00:00') AS mins_since_load,
       CASE WHEN last_loaded_ts >= '2026-04-30 17:45:00' THEN 'fresh'
            WHEN last_loaded_ts >= '2026-04-30 17:30:00' THEN 'slow' ELSE 'stale' END AS status
FROM raw_ed_events
WHERE ingestion_ts <= '2026-04-30 18:00:00'
GROUP BY upper(source_system)
