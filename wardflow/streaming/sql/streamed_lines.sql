-- What the streaming ingest appends to the raw table, apart from each batch's load time.
SELECT event_id, attendance_id, patient_id, event_type, event_ts, recorded_ts, source_system,
       patient_name, filepath AS source_filename
FROM ${validated_lines}
WHERE reasons = []
