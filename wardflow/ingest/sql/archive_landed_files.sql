WITH converted AS (
    SELECT filepath, count(payload) AS lines,
           split_part(filepath, '/', -1) AS name,
           'processed/year=2026/month=04/day=30/' || name AS archive_path
    FROM landing_files
    SEMI JOIN convert_ledger USING (filepath)
    LEFT JOIN landing_lines USING (filepath)
    GROUP BY filepath
)
SELECT filepath, archive_path,
       filepath = min(filepath) OVER (PARTITION BY archive_path)
           AND strlen(name) BETWEEN 1 AND 255 AND name NOT IN ('.', '..') AS moved,
       if(moved, lines, NULL) AS line_count
FROM converted
