WITH history AS (FROM raw_ed_events WHERE ingestion_ts < '2026-04-20'),
earlier AS (WITH raw_ed_events AS (FROM history) SELECT f AS b FROM ${fact_attendances} f),
later AS (SELECT f AS a FROM ${fact_attendances} f),
changes AS (
    SELECT *, CASE WHEN b IS NULL THEN 'insert' WHEN a IS NULL THEN 'delete' ELSE 'update' END
                  AS change_type
    FROM earlier
    FULL JOIN later
           ON a.attendance_id IS NOT DISTINCT FROM b.attendance_id
          AND a.source_system IS NOT DISTINCT FROM b.source_system
          AND a.patient_key IS NOT DISTINCT FROM b.patient_key
    WHERE a IS DISTINCT FROM b
)
SELECT unnest(coalesce(a, b)), change_type,
       list_sort([
           name FOR name IN json_keys(to_json(coalesce(a, b)))
           IF change_type = 'update'
              AND (to_json(a) ->> name) IS DISTINCT FROM (to_json(b) ->> name)
       ]) AS changed_columns
FROM changes
