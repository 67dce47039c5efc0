SELECT attendance_id, event_type, event_id, event_ts, recorded_ts, source_system, patient_key
FROM ${latest_times}
WHERE attendance_id IS NOT NULL AND event_type IS NOT NULL
