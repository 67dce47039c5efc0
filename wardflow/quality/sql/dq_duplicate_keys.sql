SELECT model, column_name, key_value, count(*) AS row_count
FROM (
    SELECT 'stage_events' AS model, 'event_id' AS column_name, event_id AS key_value
    FROM ${stage_events}
    UNION ALL SELECT 'dim_patient', 'patient_sk', patient_sk FROM ${dim_patient}
    UNION ALL SELECT 'fact_events', 'event_id', event_id FROM ${fact_events}
    UNION ALL SELECT 'fact_attendances', 'attendance_id', attendance_id FROM ${fact_attendances}
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
