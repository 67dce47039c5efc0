SELECT attendance_id,
       any_value(event_ts) FILTER (event_type = 'ARRIVAL') AS arrival_ts,
       any_value(recorded_ts) FILTER (event_type = 'ARRIVAL') AS arrival_recorded_ts,
       any_value(event_ts) FILTER (event_type = 'TRIAGE_COMPLETED') AS triage_ts,
       any_value(recorded_ts) FILTER (event_type = 'TRIAGE_COMPLETED') AS triage_recorded_ts,
       any_value(event_ts) FILTER (event_type = 'CLINICAL_REVIEW_STARTED') AS review_ts,
       any_value(recorded_ts) FILTER (event_type = 'CLINICAL_REVIEW_STARTED') AS review_recorded_ts,
       any_value(event_ts) FILTER (event_type = 'DISCHARGE_HOME') AS discharge_ts,
       any_value(recorded_ts) FILTER (event_type = 'DISCHARGE_HOME') AS discharge_recorded_ts
FROM ${latest_times}
WHERE attendance_id IS NOT NULL
GROUP BY attendance_id
