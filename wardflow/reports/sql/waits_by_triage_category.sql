WITH raw_ed_events AS (FROM ${replay_landing_folder}),
categories AS (
    SELECT t.attendance_id, min(r.triage_category)::BIGINT AS triage_category
    FROM ${latest_event_per_type} t
    JOIN raw_ed_events r USING (event_id, recorded_ts)
    WHERE t.event_type = 'TRIAGE_COMPLETED' AND r.triage_category IN ('1', '2', '3', '4', '5')
    GROUP BY ALL
)
SELECT triage_category, count(*) AS attendances,
       count(*) FILTER (outcome = 'TRANSFER_TO_WARD') AS ward_transfers,
       count(*) FILTER (review_mins >= 0) AS reviewed,
       avg(review_mins) FILTER (review_mins >= 0) AS mean_review_mins
FROM ${attendance_outcomes}
LEFT JOIN categories USING (attendance_id)
GROUP BY triage_category
