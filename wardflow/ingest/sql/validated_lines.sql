-- Every non-blank landed line with its fields as sent and as typed, and its faults.
WITH fields AS (
    SELECT *,
           CASE WHEN regexp_full_match(
                    text,
                    '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                    || '(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
                THEN try_cast(regexp_replace(text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                     - coalesce(try_cast(ltrim(regexp_extract(text, '[+-]\d\d:\d\d$'), '+')
                                         || ':00' AS INTERVAL), INTERVAL 0 MINUTE)
           END AS utc
    FROM ${landed_fields}
),
objects AS (
    SELECT filepath, line_no, map(list(field), list(text)) AS sent,
           map(list(field), list(json_type)) AS types,
           any_value(utc) FILTER (field = 'event_ts') AS event_ts,
           any_value(utc) FILTER (field = 'recorded_ts') AS recorded_ts
    FROM fields
    GROUP BY filepath, line_no
)
SELECT filepath, line_no, payload, sent, types,
       sent['event_id'] AS event_id, sent['attendance_id'] AS attendance_id,
       sent['patient_id'] AS patient_id, sent['event_type'] AS event_type, event_ts, recorded_ts,
       sent['source_system'] AS source_system, sent['patient_name'] AS patient_name,
       CASE WHEN try(json_type(payload)) IS DISTINCT FROM 'OBJECT' THEN ['malformed'] ELSE [
           if(sent[name] IS NULL, 'missing_', 'bad_') || name
           FOR name IN ['event_id', 'attendance_id', 'patient_id', 'event_type', 'event_ts',
                        'recorded_ts', 'source_system', 'patient_name']
           IF sent[name] IS NULL OR (name = 'event_ts' AND event_ts IS NULL)
              OR (name = 'recorded_ts' AND recorded_ts IS NULL)
       ] END AS reasons
FROM landing_lines
LEFT JOIN objects USING (filepath, line_no)
WHERE regexp_matches(payload, '\S')
