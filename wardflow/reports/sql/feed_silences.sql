WITH heard AS (
    SELECT DISTINCT upper(source_system) AS source_system, recorded_ts
    FROM raw_ed_events
    WHERE source_system IS NOT NULL AND recorded_ts <= '2026-04-30 18:00:00'
),
gaps AS (
    SELECT source_system,
           lag(recorded_ts) OVER (PARTITION BY source_system ORDER BY recorded_ts) AS silent_from,
           recorded_ts AS silent_to
    FROM heard
)
SELECT *, date_diff('minute', silent_from, silent_to) AS silent_mins
FROM gaps
WHERE silent_to > silent_from + INTERVAL 2 HOUR
