WITH fates AS (
    SELECT filepath,
           CASE WHEN reasons != [] THEN 'invalid'
                WHEN EXISTS (FROM raw_ed_events r
                             WHERE r.event_id = l.event_id AND r.recorded_ts = l.recorded_ts)
                THEN 'loaded'
                WHEN EXISTS (FROM converted_events c
                             WHERE c.event_id = l.event_id AND c.recorded_ts = l.recorded_ts)
                THEN 'converted'
                ELSE 'lost' END AS fate
    FROM ${validated_lines} l
)
SELECT filepath, count(*) FILTER (fate = 'invalid') AS invalid_lines,
       count(*) FILTER (fate = 'loaded') AS loaded_lines,
       count(*) FILTER (fate = 'converted') AS converted_lines,
       count(*) FILTER (fate = 'lost') AS lost_lines
FROM landing_files
SEMI JOIN convert_ledger USING (filepath)
LEFT JOIN fates USING (filepath)
GROUP BY filepath
