WITH steps AS (
    SELECT attendance_id, source_system, unnest([1, 2, 3, 4]) AS place,
           unnest(['arrival', 'triage', 'review', 'departure']) AS step,
           unnest([arrival_ts, triage_ts, review_ts, departure_ts]) AS step_ts
    FROM ${attendance_outcomes}
)
SELECT attendance_id, later.source_system, later.step, later.step_ts,
       earlier.step AS should_follow, earlier.step_ts AS should_follow_ts,
       date_diff('minute', later.step_ts, earlier.step_ts) AS early_by_mins
FROM steps earlier
JOIN steps later USING (attendance_id)
WHERE earlier.place < later.place AND later.step_ts < earlier.step_ts
