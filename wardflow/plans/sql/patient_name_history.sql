WITH instants AS (
    SELECT DISTINCT ON (patient_key, event_ts) *
    FROM ${stage_events}
    WHERE patient_key IS NOT NULL AND patient_name IS NOT NULL AND event_ts IS NOT NULL
    ORDER BY patient_key, event_ts, recorded_ts DESC NULLS LAST, event_id DESC NULLS LAST
),
openings AS (
    FROM instants
    QUALIFY patient_name IS DISTINCT FROM
            lag(patient_name) OVER (PARTITION BY patient_key ORDER BY event_ts)
)
SELECT patient_key, row_number() OVER versions AS version_no, patient_name, event_ts AS valid_from,
       lead(event_ts) OVER versions AS valid_to, lead(event_ts) OVER versions IS NULL AS is_current
FROM openings
WINDOW versions AS (PARTITION BY patient_key ORDER BY event_ts)
