WITH versions AS (
    SELECT event_id, attendance_id, patient_id AS patient_key, upper(event_type) AS event_type,
           event_ts, recorded_ts, upper(source_system) AS source_system,
           lower(patient_name) AS patient_name, min(ingestion_ts) AS known_from
    FROM raw_ed_events
    GROUP BY ALL
),
-- A version is shown from its own first load until the first load of any better one.
periods AS (
    SELECT *, min(known_from) OVER (
        PARTITION BY event_id
        ORDER BY recorded_ts DESC NULLS LAST, event_ts DESC NULLS LAST,
                 attendance_id DESC NULLS LAST, patient_key DESC NULLS LAST,
                 event_type DESC NULLS LAST, source_system DESC NULLS LAST,
                 patient_name DESC NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known_to
    FROM versions
)
SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY known_from) AS version_no
FROM periods
WHERE known_to IS NULL OR known_from < known_to
