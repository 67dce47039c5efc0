WITH loaded AS (
    FROM raw_ed_events
    UNION ALL BY NAME FROM ${unloaded_events} SEMI JOIN converted_files USING (filepath)
    UNION ALL BY NAME FROM ${convert_landed_files}
)
FROM (WITH raw_ed_events AS (FROM loaded) FROM ${fact_events})
