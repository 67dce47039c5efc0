SELECT 'stg_ed_events' AS model, 'staging' AS layer, 'view' AS materialized, count(*) AS row_count
FROM ${stage_events}
UNION ALL SELECT 'int_fact_ed_events_as_attendances', 'intermediate', 'view', count(*)
FROM ${attendance_keys}
UNION ALL SELECT 'int_fact_ed_events_max_arrival', 'intermediate', 'view', count(*)
FROM ${latest_arrival}
UNION ALL SELECT 'int_fact_ed_events_max_triage', 'intermediate', 'view', count(*)
FROM ${latest_triage}
UNION ALL SELECT 'int_fact_ed_events_max_clinic_review', 'intermediate', 'view', count(*)
FROM ${latest_review}
UNION ALL SELECT 'int_fact_ed_events_max_discharge', 'intermediate', 'view', count(*)
FROM ${latest_discharge}
UNION ALL SELECT 'dim_patient', 'mart', 'table', count(*) FROM ${dim_patient}
UNION ALL SELECT 'fact_ed_events', 'mart', 'table', count(*) FROM ${fact_events}
UNION ALL SELECT 'fact_ed_attendances', 'mart', 'table', count(*) FROM ${fact_attendances}
