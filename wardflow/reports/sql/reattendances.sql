WITH linked AS (
    SELECT attendance_id, patient_key, arrival_ts,
           last(attendance_id) OVER earlier AS previous_attendance_id,
           max(departure_ts) OVER earlier AS last_departure_ts
    FROM ${attendance_outcomes}
    WHERE patient_key != 'P000000000'
    WINDOW earlier AS (PARTITION BY patient_key ORDER BY arrival_ts, attendance_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN previous_attendance_id IS NULL THEN 'first'
               WHEN last_departure_ts IS NULL THEN 'unknown'
               WHEN arrival_ts < last_departure_ts THEN 'overlap'
               WHEN arrival_ts <= last_departure_ts + INTERVAL 7 DAY THEN 'return'
               ELSE 'later' END AS kind
FROM linked
