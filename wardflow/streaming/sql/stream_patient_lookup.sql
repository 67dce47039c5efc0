WITH dimension AS (FROM ${dim_patient})
SELECT e.event_id, e.patient_id AS patient_key, e.event_ts, e.recorded_ts, v.patient_sk,
       v.patient_name AS known_name,
       CASE WHEN NOT EXISTS (FROM dimension d WHERE d.patient_key = e.patient_id) THEN 'new_patient'
            WHEN v.patient_sk IS NULL THEN 'no_version'
            WHEN lower(e.patient_name) = v.patient_name THEN 'same_name'
            ELSE 'other_name' END AS status
FROM converted_events e
LEFT JOIN dimension v
       ON v.patient_key = e.patient_id AND v.from_dttm <= e.event_ts
      AND e.event_ts <= coalesce(v.to_dttm, TIMESTAMP '9999-01-01')
