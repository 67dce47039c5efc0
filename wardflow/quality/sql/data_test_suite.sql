WITH staged AS (FROM ${stage_events}),
event_fact AS (FROM ${fact_events}),
attendance_fact AS (FROM ${fact_attendances}),
null_counts AS (
    SELECT 'raw' AS model,
           count(*) - count(COLUMNS(['event_id', 'attendance_id', 'patient_id', 'event_type',
                                     'event_ts', 'recorded_ts', 'source_system']))
    FROM raw_ed_events
    UNION ALL BY NAME
    SELECT 'stage_events' AS model, count(*) - count(COLUMNS(* EXCLUDE (patient_name))) FROM staged
    UNION ALL BY NAME
    SELECT 'dim_patient' AS model, count(*) - count(patient_sk) AS patient_sk FROM ${dim_patient}
    UNION ALL BY NAME
    SELECT 'fact_events' AS model, count(*) - count(COLUMNS(*)) FROM event_fact
    UNION ALL BY NAME
    SELECT 'fact_attendances' AS model,
           count(*) - count(COLUMNS(['attendance_id', 'source_system', 'patient_key', 'patient_sk']))
    FROM attendance_fact
),
unique_keys (model, column_name) AS (
    VALUES ('stage_events', 'event_id'), ('dim_patient', 'patient_sk'),
           ('fact_events', 'event_id'), ('fact_attendances', 'attendance_id')
),
results AS (
    SELECT model, 'not_null' AS test, column_name, failures
    FROM null_counts UNPIVOT (failures FOR column_name IN (COLUMNS(* EXCLUDE (model))))
    UNION ALL SELECT model, 'unique', column_name, count(key_value)
    FROM unique_keys LEFT JOIN ${dq_duplicate_keys} USING (model, column_name) GROUP BY ALL
    UNION ALL SELECT 'fact_events', 'not_empty', '', (count(*) = 0)::BIGINT FROM event_fact
    UNION ALL SELECT 'fact_attendances', 'not_empty', '', (count(*) = 0)::BIGINT
    FROM attendance_fact
    UNION ALL SELECT 'stage_events', 'no_future_events', '', count(*)
    FROM staged WHERE recorded_ts > TIMESTAMP '2026-04-30 18:00:00'
    UNION ALL SELECT 'fact_attendances', 'no_discharge_before_arrival', '', count(*)
    FROM attendance_fact WHERE arrival_ts > discharge_ts
)
SELECT model, test, column_name,
       if(model LIKE 'fact%' AND column_name LIKE 'patient%', 'warn', 'error') AS severity,
       failures, if(failures = 0, 'pass', severity) AS status
FROM results
