WITH reread AS (
    SELECT *, [
        CASE WHEN regexp_full_match(text, '\d{13}') THEN epoch_ms(text::BIGINT)
             WHEN regexp_full_match(text, '\d\d/\d\d/\d{4} \d\d:\d\d')
             THEN try_strptime(text, '%d/%m/%Y %H:%M') END
        FOR text IN [sent['event_ts'], sent['recorded_ts']]
    ] AS recovered
    FROM ${validated_lines}
    WHERE reasons != []
),
candidates AS (
    SELECT filepath, line_no, event_id, attendance_id, patient_id, event_type,
           coalesce(event_ts, recovered[1]) AS event_ts,
           coalesce(recorded_ts, recovered[2]) AS recorded_ts, source_system, patient_name
    FROM reread
)
FROM candidates WHERE COLUMNS(* EXCLUDE (patient_name)) IS NOT NULL
