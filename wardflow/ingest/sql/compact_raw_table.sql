SELECT strftime(ingestion_ts, '%Y') AS year, strftime(ingestion_ts, '%m') AS month,
       strftime(ingestion_ts, '%d') AS day, count(*) AS row_count,
       count(DISTINCT source_filename) AS source_files, count(DISTINCT ingestion_ts) AS loads,
       min(recorded_ts) AS first_recorded_ts, max(recorded_ts) AS last_recorded_ts
FROM raw_ed_events
GROUP BY ALL
