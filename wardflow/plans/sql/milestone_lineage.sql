SELECT m.attendance_id, m.event_type, m.event_id, m.event_ts, m.recorded_ts,
       first(r.source_filename ORDER BY r.ingestion_ts, r.source_filename) AS source_filename,
       min(r.ingestion_ts) AS ingestion_ts, count(*) AS deliveries
FROM ${latest_times} m
JOIN raw_ed_events r
  ON r.attendance_id = m.attendance_id AND upper(r.event_type) = m.event_type
 AND r.event_id IS NOT DISTINCT FROM m.event_id
 AND r.patient_id IS NOT DISTINCT FROM m.patient_key
 AND r.event_ts IS NOT DISTINCT FROM m.event_ts
 AND r.recorded_ts IS NOT DISTINCT FROM m.recorded_ts
 AND upper(r.source_system) IS NOT DISTINCT FROM m.source_system
 AND lower(r.patient_name) IS NOT DISTINCT FROM m.patient_name
WHERE m.event_type IN ('ARRIVAL', 'TRIAGE_COMPLETED', 'CLINICAL_REVIEW_STARTED', 'DISCHARGE_HOME')
GROUP BY ALL
