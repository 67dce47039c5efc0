WITH faults AS (
    SELECT filepath, line_no, upper(source_system) AS source_system, unnest(reasons) AS reason
    FROM ${validated_lines}
)
SELECT try_strptime(regexp_extract(filepath, 'year=\d{4}/month=\d\d/day=\d\d/'),
                    'year=%Y/month=%m/day=%d/')::DATE AS landed_date,
       faults.source_system, reason, count(*) AS line_count,
       count(released.event_id) AS recoverable, min(filepath) AS first_file
FROM faults
LEFT JOIN ${reprocess_quarantine} released USING (filepath, line_no)
GROUP BY ALL
