WITH counted AS (
    SELECT filepath, filepath IN (FROM load_ledger) AS in_ledger,
           (SELECT count(*) FROM converted_events e WHERE e.filepath = f.filepath) AS file_rows,
           (SELECT count(*) FROM raw_ed_events WHERE source_filename = f.filepath) AS raw_rows
    FROM converted_files f
)
SELECT *, CASE WHEN NOT in_ledger THEN if(raw_rows = 0, 'pending', 'unrecorded')
               WHEN raw_rows = file_rows THEN 'ok'
               WHEN raw_rows < file_rows THEN 'short' ELSE 'excess' END AS status
FROM counted
