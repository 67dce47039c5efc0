WITH kept AS (FROM raw_ed_events WHERE upper(source_system) IS DISTINCT FROM 'SMOKE_TEST')
FROM (WITH raw_ed_events AS (FROM kept) FROM ${stage_events})
