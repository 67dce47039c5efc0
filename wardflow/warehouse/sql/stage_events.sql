SELECT DISTINCT ON (event_id) *
FROM ${standardised_deliveries}
ORDER BY event_id, recorded_ts DESC NULLS LAST, event_ts DESC NULLS LAST,
         attendance_id DESC NULLS LAST, patient_key DESC NULLS LAST, event_type DESC NULLS LAST,
         source_system DESC NULLS LAST, patient_name DESC NULLS LAST
