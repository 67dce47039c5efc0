-- Every raw delivery in the columns and letter case of staging.
SELECT event_id, attendance_id, patient_id AS patient_key, upper(event_type) AS event_type,
       event_ts, recorded_ts, upper(source_system) AS source_system,
       lower(patient_name) AS patient_name
FROM raw_ed_events
