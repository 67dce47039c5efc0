WITH RECURSIVE identified AS (
    SELECT DISTINCT event_id, attendance_id, patient_id
    FROM raw_ed_events
    WHERE patient_id != 'P000000000'
),
links AS (
    SELECT DISTINCT one.patient_id AS here, other.patient_id AS there
    FROM identified one
    JOIN identified other USING (event_id, attendance_id)
),
reachable AS (
    SELECT patient_id, patient_id AS here FROM identified
    UNION
    SELECT patient_id, there FROM reachable JOIN links USING (here)
)
SELECT patient_id, min(here) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY patient_id
