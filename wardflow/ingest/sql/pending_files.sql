WITH waiting AS (
    SELECT 'convert' AS stage, filepath, size_bytes, landed_ts AS waiting_since
    FROM landing_files ANTI JOIN convert_ledger USING (filepath)
    UNION ALL
    SELECT 'load', filepath, content_length, written_ts
    FROM converted_files ANTI JOIN load_ledger USING (filepath)
)
SELECT stage, filepath, regexp_replace(filepath, '^store://lake/', '') AS object_key,
       split_part(filepath, '/', -1) AS filename, size_bytes, waiting_since,
       waiting_since < TIMESTAMP '2026-04-30 17:30:00' AS overdue
FROM waiting
