SELECT attendance_id, event_type, count(*) AS event_count,
       first(event_ts ORDER BY recorded_ts, event_ts) AS first_event_ts,
       min(recorded_ts) AS first_recorded_ts,
       last(event_ts ORDER BY recorded_ts, event_ts) AS final_event_ts,
       max(recorded_ts) AS final_recorded_ts,
       date_diff('minute', first_event_ts, final_event_ts) AS shift_mins
FROM ${stage_events}
WHERE attendance_id IS NOT NULL AND event_type IS NOT NULL
  AND event_ts IS NOT NULL AND recorded_ts IS NOT NULL
GROUP BY attendance_id, event_type
HAVING count(*) > 1
