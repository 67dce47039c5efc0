WITH latest AS (FROM ${latest_event_per_type}),
departures AS (
    SELECT DISTINCT ON (attendance_id) *
    FROM latest
    WHERE event_type IN ('DISCHARGE_HOME', 'TRANSFER_TO_WARD', 'LEFT_WITHOUT_BEING_SEEN')
    ORDER BY attendance_id, recorded_ts DESC NULLS LAST, event_ts DESC NULLS LAST,
             event_id DESC NULLS LAST
)
SELECT attendance_id, a.source_system, a.patient_key, a.event_ts AS arrival_ts,
       t.event_ts AS triage_ts, r.event_ts AS review_ts, d.event_ts AS departure_ts,
       d.event_type AS outcome,
       date_diff('minute', a.event_ts, t.event_ts) AS triage_mins,
       date_diff('minute', a.event_ts, r.event_ts) AS review_mins,
       date_diff('minute', a.event_ts, d.event_ts) AS stay_mins
FROM (FROM latest WHERE event_type = 'ARRIVAL' AND event_ts IS NOT NULL) a
LEFT JOIN (FROM latest WHERE event_type = 'TRIAGE_COMPLETED') t USING (attendance_id)
LEFT JOIN (FROM latest WHERE event_type = 'CLINICAL_REVIEW_STARTED') r USING (attendance_id)
LEFT JOIN departures d USING (attendance_id)
