SELECT filepath, count(*) FILTER (reasons = []) AS clean_rows,
       count(*) FILTER (reasons != []) AS quarantined_rows, 1::BIGINT AS ledger_entries
FROM landing_files
ANTI JOIN convert_ledger USING (filepath)
LEFT JOIN ${validated_lines} USING (filepath)
GROUP BY filepath
