WITH examined AS (
    SELECT filepath FROM converted_files
    WHERE filepath IN (FROM load_ledger) OR filepath IN (SELECT source_filename FROM raw_ed_events)
),
wanted AS (
    SELECT * RENAME (filepath AS source_filename), row_number() OVER delivery AS copy
    FROM converted_events SEMI JOIN examined USING (filepath)
    WINDOW delivery AS (PARTITION BY event_id, attendance_id, patient_id, event_type, event_ts,
                        recorded_ts, source_system, patient_name, filepath)
),
loaded AS (
    SELECT *, row_number() OVER (delivery ORDER BY ingestion_ts) AS copy
    FROM raw_ed_events
    WINDOW delivery AS (PARTITION BY event_id, attendance_id, patient_id, event_type, event_ts,
                        recorded_ts, source_system, patient_name, source_filename)
)
SELECT * FROM raw_ed_events
ANTI JOIN wanted USING (event_id, attendance_id, patient_id, event_type, event_ts, recorded_ts,
                        source_system, patient_name, source_filename)
UNION ALL BY NAME
SELECT wanted.* EXCLUDE (copy), coalesce(ingestion_ts, TIMESTAMP '2026-04-30 18:00:00') AS ingestion_ts
FROM wanted
LEFT JOIN loaded USING (event_id, attendance_id, patient_id, event_type, event_ts, recorded_ts,
                        source_system, patient_name, source_filename, copy)
UNION ALL BY NAME
SELECT event_id, attendance_id, patient_id, event_type, event_ts, recorded_ts, source_system,
       patient_name, filepath AS source_filename, TIMESTAMP '2026-04-30 18:00:00' AS ingestion_ts
FROM ${validated_lines}
SEMI JOIN landing_files USING (filepath)
SEMI JOIN convert_ledger USING (filepath)
ANTI JOIN raw_ed_events USING (event_id, recorded_ts)
ANTI JOIN converted_events USING (event_id, recorded_ts)
WHERE reasons = []
