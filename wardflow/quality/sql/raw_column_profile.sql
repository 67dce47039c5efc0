WITH texts AS (
    SELECT upper(source_system) AS sender,
           COLUMNS(* EXCLUDE (source_filename, ingestion_ts))::VARCHAR
    FROM raw_ed_events
)
SELECT sender AS source_system, column_name, count(*) AS row_count,
       count(*) - count(text) AS null_rows,
       count(*) FILTER (regexp_full_match(text, ' *|nan|None')) AS empty_rows,
       count(DISTINCT text) AS distinct_values,
       max(strlen(text)) FILTER (column_name NOT IN ('event_ts', 'recorded_ts')) AS max_bytes
FROM texts UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (sender))))
GROUP BY sender, column_name
