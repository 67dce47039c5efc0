WITH counts AS (
    SELECT source_system, patient_key, count(*) AS attendances, max(arrival_ts) AS last_arrival_ts
    FROM ${attendance_outcomes}
    WHERE source_system IS NOT NULL AND patient_key != 'P000000000'
    GROUP BY ALL
)
SELECT source_system,
       row_number() OVER (PARTITION BY source_system ORDER BY attendances DESC, patient_key)
           AS place,
       patient_key, patient_name, attendances, last_arrival_ts
FROM counts
LEFT JOIN (FROM ${patient_name_history} WHERE is_current) USING (patient_key)
QUALIFY place <= 10
