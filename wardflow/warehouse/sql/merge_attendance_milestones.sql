WITH sides AS (
    FROM ${latest_event_per_type}
    UNION ALL FROM (WITH raw_ed_events AS (FROM ${unloaded_events}) FROM ${latest_event_per_type})
    UNION ALL BY NAME SELECT attendance_id FROM ${attendance_milestones}
),
-- Under ids of their own, the two sides' events compete for milestones but never replace each other.
unrelated AS (
    SELECT * REPLACE (uuid()::VARCHAR AS event_id), patient_key AS patient_id, '' AS patient_name
    FROM sides
)
FROM (WITH raw_ed_events AS (FROM unrelated) FROM ${attendance_milestones})
