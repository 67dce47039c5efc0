WITH loaded AS (FROM ${load_converted_files} UNION ALL BY NAME FROM ${convert_landed_files})
FROM (WITH raw_ed_events AS (FROM loaded) FROM ${fact_attendances})
