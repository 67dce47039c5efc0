WITH runs AS (
    SELECT unnest(['2026-04-26 21:00', '2026-04-26 22:15', '2026-04-26 23:15', '2026-04-30 12:00',
                   '2026-04-30 18:00', '2026-04-30 18:15'])::TIMESTAMP AS run_ts
),
files AS (
    SELECT filepath, landed_ts, filepath NOT IN (FROM convert_ledger) AS is_new,
           count(*) FILTER (reasons = []) AS clean, count(*) FILTER (reasons != []) AS invalid
    FROM landing_files
    LEFT JOIN ${validated_lines} USING (filepath)
    GROUP BY filepath, landed_ts
),
-- A run converts if it is the first after some new file with a clean line has landed.
converting AS (
    SELECT DISTINCT (SELECT min(run_ts) FROM runs WHERE run_ts > landed_ts) AS run_ts
    FROM files WHERE is_new AND clean > 0
),
converted AS (
    SELECT *, (SELECT min(run_ts) FROM converting WHERE is_new AND run_ts > landed_ts) AS done_ts
    FROM files
),
fates AS (
    SELECT *, 1 = row_number() OVER (
        PARTITION BY done_ts::DATE, split_part(filepath, '/', -1) ORDER BY done_ts, filepath
    ) AS moves
    FROM converted
),
seen AS (
    SELECT *, is_new AND coalesce(done_ts >= run_ts, true) AS waits
    FROM runs LEFT JOIN fates ON landed_ts < run_ts
),
counted AS (
    SELECT run_ts,
           count(filepath) FILTER (waits OR NOT is_new OR NOT moves) AS listed_files,
           count(*) FILTER (waits) AS new_files,
           coalesce(sum(clean) FILTER (waits), 0)::BIGINT AS clean_lines,
           coalesce(sum(invalid) FILTER (waits), 0)::BIGINT AS invalid_lines,
           count(*) FILTER (moves AND done_ts = run_ts) AS moved_files
    FROM seen
    GROUP BY run_ts
)
SELECT run_ts,
       CASE WHEN listed_files = 0 THEN 'no_files'
            WHEN new_files = 0 THEN 'no_new_files'
            WHEN clean_lines + invalid_lines = 0 THEN 'no_data'
            WHEN clean_lines = 0 THEN 'no_valid_data' ELSE 'ok' END AS status,
       * EXCLUDE (run_ts)
FROM counted
