WITH fields AS (
    SELECT *, max(upper(text)) FILTER (field = 'source_system' AND json_type = 'string')
                  OVER (PARTITION BY filepath, line_no) AS source_system
    FROM ${landed_fields}
)
SELECT source_system, field, json_type,
       field IN ('event_id', 'attendance_id', 'patient_id', 'event_type', 'event_ts',
                 'recorded_ts', 'source_system', 'patient_name') AS declared,
       count(*) AS line_count, count(DISTINCT filepath) AS file_count
FROM fields
GROUP BY ALL
