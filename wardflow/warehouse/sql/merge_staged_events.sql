WITH target AS (FROM ${stage_events}),
delivered AS (FROM raw_ed_events UNION ALL BY NAME FROM ${unloaded_events}),
merged AS (WITH raw_ed_events AS (FROM delivered) FROM ${stage_events})
SELECT merged.*,
       CASE WHEN old.version IS NULL THEN 'inserted'
            WHEN old.version IS DISTINCT FROM merged THEN 'updated'
            ELSE 'unchanged' END AS action
FROM merged
LEFT JOIN (SELECT event_id, target AS version FROM target) old
       ON old.event_id IS NOT DISTINCT FROM merged.event_id
