SELECT attendance_id, event_ts AS triage_ts
FROM ${latest_times}
WHERE event_type = 'TRIAGE_COMPLETED'
