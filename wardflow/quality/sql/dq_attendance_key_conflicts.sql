WITH claims AS (
    SELECT attendance_id, source_system, patient_key, count(*) AS event_count,
           max(recorded_ts) AS last_recorded_ts
    FROM ${stage_events}
    GROUP BY ALL
),
variety AS (
    SELECT attendance_id, count(DISTINCT [source_system]) AS systems,
           count(DISTINCT [patient_key]) AS patients
    FROM claims
    GROUP BY attendance_id
    HAVING count(*) > 1
)
SELECT attendance_id, source_system, patient_key,
       CASE WHEN patients = 1 THEN 'system' WHEN systems = 1 THEN 'patient' ELSE 'both' END
           AS conflict,
       event_count, last_recorded_ts
FROM claims JOIN variety USING (attendance_id)
