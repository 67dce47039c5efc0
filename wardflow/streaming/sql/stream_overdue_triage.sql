SELECT attendance_id, source_system, arrival_ts, triage_ts,
       if(triage_ts IS NULL, 'missing', 'late') AS reason
FROM ${attendance_outcomes}
WHERE arrival_ts + INTERVAL 15 MINUTE < coalesce(triage_ts, TIMESTAMP '2026-04-30 18:00:00')
