SELECT * RENAME (filepath AS source_filename), TIMESTAMP '2026-04-30 18:00:00' AS ingestion_ts
FROM ${unloaded_events}
SEMI JOIN converted_files USING (filepath)
WHERE NOT contains(filepath, '/year=2026/month=04/day=30/')
  AND filepath NOT IN (SELECT source_filename FROM raw_ed_events)
