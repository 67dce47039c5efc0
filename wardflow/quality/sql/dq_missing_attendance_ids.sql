SELECT *, CASE WHEN attendance_id IS NULL THEN 'null'
               WHEN regexp_full_match(attendance_id, ' *') THEN 'blank'
               WHEN attendance_id IN ('nan', 'None') THEN 'stand_in' END AS reason
FROM raw_ed_events
WHERE reason IS NOT NULL
