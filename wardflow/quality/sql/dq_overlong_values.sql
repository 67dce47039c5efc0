SELECT filepath, column_name, count(*) FILTER (strlen(text) > 50) AS bad_rows,
       max(strlen(text)) AS max_bytes, count(*) AS file_rows
FROM converted_events
UNPIVOT (text FOR column_name IN (event_id, attendance_id, patient_id, event_type, source_system))
GROUP BY ALL
HAVING bad_rows > 0
