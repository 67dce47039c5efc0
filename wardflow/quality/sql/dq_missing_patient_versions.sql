WITH unmatched AS (
    SELECT 'fact_events' AS model, event_id, attendance_id, source_system, patient_key,
           event_ts AS lookup_ts
    FROM ${fact_events} WHERE patient_sk IS NULL
    UNION ALL
    SELECT 'fact_attendances', NULL, attendance_id, source_system, patient_key, arrival_ts
    FROM ${fact_attendances} WHERE patient_sk IS NULL
)
SELECT *, CASE WHEN patient_key IS NULL THEN 'no_patient'
               WHEN lookup_ts IS NULL THEN 'no_time'
               WHEN NOT EXISTS (
                   FROM ${dim_patient} v
                   WHERE v.patient_key = u.patient_key AND v.from_dttm <= u.lookup_ts
               ) THEN 'before_first_version'
               ELSE 'gap' END AS reason
FROM unmatched u
