WITH flagged AS (
    SELECT *, ingestion_ts >= '2026-04-20' AND ingestion_ts < '2026-04-27' AS withdrawn
    FROM raw_ed_events
),
earlier AS (SELECT event_id, e AS version FROM ${stage_events} e),
later AS (
    WITH raw_ed_events AS (FROM flagged WHERE NOT withdrawn)
    SELECT event_id, e AS version FROM ${stage_events} e
)
SELECT earlier.event_id,
       CASE WHEN later.version IS NULL THEN 'removed'
            WHEN later.version IS DISTINCT FROM earlier.version THEN 'reverted'
            ELSE 'unchanged' END AS action,
       later.version.attendance_id, later.version.patient_key, later.version.event_type,
       later.version.event_ts, later.version.recorded_ts, later.version.source_system,
       later.version.patient_name
FROM earlier
SEMI JOIN flagged ON withdrawn AND flagged.event_id IS NOT DISTINCT FROM earlier.event_id
LEFT JOIN later ON later.event_id IS NOT DISTINCT FROM earlier.event_id
