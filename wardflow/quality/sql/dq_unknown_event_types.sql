SELECT source_system, event_type, count(*) AS event_count,
       count(DISTINCT attendance_id) AS attendances, min(recorded_ts) AS first_recorded_ts,
       max(recorded_ts) AS last_recorded_ts
FROM ${stage_events}
WHERE event_type NOT IN ('ARRIVAL', 'TRIAGE_COMPLETED', 'CLINICAL_REVIEW_STARTED',
                         'DISCHARGE_HOME', 'TRANSFER_TO_WARD', 'LEFT_WITHOUT_BEING_SEEN')
GROUP BY ALL
