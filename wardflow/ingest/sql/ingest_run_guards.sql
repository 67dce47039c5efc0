WITH landed AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, landed_ts) + INTERVAL 15 MINUTE AS run_ts, filepath,
           size_bytes, count(*) FILTER (reasons = []) AS clean,
           count(*) FILTER (reasons != []) AS invalid
    FROM landing_files
    LEFT JOIN ${validated_lines} USING (filepath)
    GROUP BY ALL
),
runs AS (
    SELECT unnest(generate_series(min(run_ts), max(run_ts), INTERVAL 15 MINUTE)) AS run_ts
    FROM landed
)
SELECT run_ts, count(filepath) AS files, coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes,
       coalesce(sum(clean), 0)::BIGINT AS clean_rows,
       coalesce(sum(invalid), 0)::BIGINT AS quarantined_rows,
       CASE WHEN files = 0 THEN 'no_new_files'
            WHEN clean_rows + quarantined_rows = 0 THEN 'no_data'
            WHEN clean_rows = 0 THEN 'no_valid_data' ELSE 'ok' END AS status
FROM runs
LEFT JOIN landed USING (run_ts)
GROUP BY run_ts
