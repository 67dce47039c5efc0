WITH openings AS (
    SELECT *
    FROM ${stage_events}
    WINDOW timeline AS (PARTITION BY patient_key ORDER BY event_ts NULLS LAST, event_id NULLS LAST)
    QUALIFY CASE WHEN lag(patient_name) OVER timeline IS NULL THEN true
                 ELSE lag(patient_name) OVER timeline != patient_name END
)
SELECT md5(coalesce(patient_key, '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(event_ts::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS patient_sk,
       patient_key, patient_name, event_ts AS from_dttm,
       lead(event_ts) OVER versions - INTERVAL 1 MILLISECOND AS to_dttm
FROM openings
WINDOW versions AS (PARTITION BY patient_key ORDER BY event_ts NULLS LAST, event_id NULLS LAST)
