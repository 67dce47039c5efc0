WITH history AS (FROM ${patient_name_history})
SELECT e.event_id, e.patient_key, e.event_ts, v.version_no, v.patient_name AS name_then,
       c.patient_name AS name_now
FROM ${stage_events} e
LEFT JOIN history v
       ON v.patient_key = e.patient_key AND v.valid_from <= e.event_ts
      AND e.event_ts < coalesce(v.valid_to, 'infinity')
LEFT JOIN history c ON c.patient_key = e.patient_key AND c.is_current
