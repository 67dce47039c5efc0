FROM raw_ed_events
UNION ALL BY NAME
SELECT * RENAME (filepath AS source_filename), TIMESTAMP '2026-04-30 18:00:00' AS ingestion_ts
FROM converted_events
SEMI JOIN ${load_manifest} ON url = filepath
