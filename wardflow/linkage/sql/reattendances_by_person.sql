SELECT attendance_id, cluster_id, arrival_ts,
       lag(attendance_id) OVER visits AS previous_attendance_id,
       max(departure_ts) OVER (visits ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS last_departure_ts,
       CASE WHEN previous_attendance_id IS NULL THEN 'first'
            WHEN last_departure_ts IS NULL THEN 'unknown'
            WHEN arrival_ts < last_departure_ts THEN 'overlap'
            WHEN arrival_ts <= last_departure_ts + INTERVAL 7 DAY THEN 'return'
            ELSE 'later' END AS kind
FROM ${attendance_outcomes}
JOIN ${patient_identity_clusters} ON patient_id = patient_key
WINDOW visits AS (PARTITION BY cluster_id ORDER BY arrival_ts, attendance_id)
