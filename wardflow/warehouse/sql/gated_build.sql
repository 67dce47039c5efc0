WITH screened AS (
    SELECT *
    FROM raw_ed_events
    WHERE event_id IS NOT NULL AND attendance_id IS NOT NULL AND patient_id IS NOT NULL
      AND event_type IS NOT NULL AND event_ts IS NOT NULL AND source_system IS NOT NULL
      AND recorded_ts <= TIMESTAMP '2026-04-30 18:00:00'
),
screened_tests AS (WITH raw_ed_events AS (FROM screened) FROM ${data_test_suite}),
screened_models AS (WITH raw_ed_events AS (FROM screened) FROM ${build_marts}),
tests AS (
    SELECT 'all' AS run, * FROM ${data_test_suite}
    UNION ALL SELECT 'screened', * FROM screened_tests
    UNION ALL SELECT 'lenient', * FROM screened_tests WHERE test != 'unique'
),
models AS (
    SELECT 'all' AS run, * FROM ${build_marts}
    UNION ALL SELECT unnest(['screened', 'lenient']), * FROM screened_models
),
failing AS (
    SELECT run, coalesce(list(model) FILTER (status = 'error'), []) AS names FROM tests GROUP BY run
),
assessed AS (
    SELECT run, model, row_count,
           CASE WHEN 'raw' IN names THEN 'skipped'
                WHEN 'stage_events' IN names THEN if(layer = 'staging', 'failed', 'skipped')
                WHEN layer != 'mart' THEN 'passed'
                WHEN 'dim_patient' IN names THEN if(model = 'dim_patient', 'failed', 'skipped')
                WHEN replace(model, '_ed_', '_') IN names THEN 'failed'
                ELSE 'passed' END AS status
    FROM models JOIN failing USING (run)
)
SELECT run, model, status, if(status = 'skipped', NULL, row_count) AS row_count FROM assessed
