SELECT event_id, attendance_id, patient_id, event_type, event_ts, recorded_ts, source_system,
       patient_name, '2026' AS year, '04' AS month, '30' AS day
FROM ${new_landed_lines}
WHERE reasons = []
