WITH steps AS (
    SELECT *, row_number() OVER (
        PARTITION BY attendance_id
        ORDER BY recorded_ts NULLS FIRST, event_ts NULLS FIRST, event_id NULLS FIRST
    ) AS step_no
    FROM ${stage_events}
    WHERE attendance_id IS NOT NULL
      AND event_type IN ('ARRIVAL', 'TRIAGE_COMPLETED', 'CLINICAL_REVIEW_STARTED', 'DISCHARGE_HOME')
)
SELECT s.attendance_id, s.step_no, s.event_id, s.event_type, s.recorded_ts,
       arg_max_null(p.event_ts, p.step_no) FILTER (p.event_type = 'ARRIVAL') AS arrival_ts,
       arg_max_null(p.event_ts, p.step_no) FILTER (p.event_type = 'TRIAGE_COMPLETED') AS triage_ts,
       arg_max_null(p.event_ts, p.step_no)
           FILTER (p.event_type = 'CLINICAL_REVIEW_STARTED') AS review_ts,
       arg_max_null(p.event_ts, p.step_no) FILTER (p.event_type = 'DISCHARGE_HOME') AS discharge_ts
FROM steps s
JOIN steps p ON p.attendance_id = s.attendance_id AND p.step_no <= s.step_no
GROUP BY ALL
