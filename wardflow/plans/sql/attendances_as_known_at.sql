WITH loaded AS (FROM raw_ed_events)
FROM (
    WITH raw_ed_events AS (FROM loaded WHERE ingestion_ts <= '2026-04-01')
    SELECT TIMESTAMP '2026-04-01' AS known_at, * FROM ${fact_attendances}
)
UNION ALL FROM (
    WITH raw_ed_events AS (FROM loaded WHERE ingestion_ts <= '2026-04-15')
    SELECT TIMESTAMP '2026-04-15' AS known_at, * FROM ${fact_attendances}
)
