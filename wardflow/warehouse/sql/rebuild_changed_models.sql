WITH declared (model, names) AS (
    VALUES
        ('dim_patient', 'patient_sk patient_key patient_name from_dttm to_dttm is_current'),
        ('fact_ed_events', 'event_id attendance_id patient_key event_type event_ts recorded_ts '
                           || 'source_system patient_sk'),
        ('fact_ed_attendances', 'attendance_id source_system arrival_ts review_ts triage_ts '
                                || 'discharge_ts arrival_to_review_mins arrival_to_triage_mins '
                                || 'arrival_to_discharge_mins patient_key patient_sk')
),
counts AS (
    SELECT 'dim_patient' AS model, count(COLUMNS(*)), count(*) AS is_current FROM ${dim_patient}
    UNION ALL BY NAME
    SELECT 'fact_ed_events' AS model, count(COLUMNS(*)) FROM ${fact_events}
    UNION ALL BY NAME
    SELECT 'fact_ed_attendances' AS model, count(COLUMNS(*)) FROM ${fact_attendances}
)
SELECT model, column_name, list_position(string_split(names, ' '), column_name) AS position,
       CASE WHEN regexp_matches(column_name, '_(ts|dttm)$') THEN 'timestamp_ntz'
            WHEN column_name LIKE '%mins' THEN 'bigint'
            WHEN column_name = 'is_current' THEN 'boolean' ELSE 'string' END AS data_type,
       filled_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (model)) INTO NAME column_name VALUE filled_rows)
JOIN declared USING (model)
