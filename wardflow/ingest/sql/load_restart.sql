SELECT source_filename, count(*) AS row_count,
       count(*) - (SELECT count(*) FROM raw_ed_events r WHERE r.source_filename = l.source_filename)
           AS new_rows,
       source_filename IN (FROM load_ledger UNION SELECT url FROM ${load_manifest}) AS in_ledger
FROM ${load_converted_files} l
GROUP BY source_filename
