SELECT attendance_id, event_ts AS discharge_ts
FROM ${latest_times}
WHERE event_type = 'DISCHARGE_HOME'
