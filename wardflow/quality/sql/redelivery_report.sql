WITH delivered AS (
    SELECT *, (attendance_id, patient_id, upper(event_type), event_ts, recorded_ts,
               upper(source_system), lower(patient_name)) AS version,
           recorded_ts IS NOT DISTINCT FROM max(recorded_ts) OVER (PARTITION BY event_id) AS newest
    FROM raw_ed_events
    WHERE event_id IS NOT NULL
)
SELECT event_id, count(*) AS deliveries, count(DISTINCT source_filename) AS files,
       count(DISTINCT version) AS versions,
       count(DISTINCT [attendance_id]) > 1 OR count(DISTINCT [patient_id]) > 1 AS moved,
       count(DISTINCT version) FILTER (newest) > 1 AS ambiguous
FROM delivered
GROUP BY event_id
HAVING count(*) > 1
