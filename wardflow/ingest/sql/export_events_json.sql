SELECT event_id, attendance_id, patient_key AS patient_id, event_type,
       replace(strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS event_ts,
       replace(strftime(recorded_ts, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS recorded_ts,
       source_system, patient_name
FROM ${stage_events}
