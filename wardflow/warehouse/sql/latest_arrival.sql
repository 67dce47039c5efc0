SELECT attendance_id, event_ts AS arrival_ts
FROM ${latest_times}
WHERE event_type = 'ARRIVAL'
