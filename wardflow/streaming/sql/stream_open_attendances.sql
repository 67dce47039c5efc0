SELECT source_system,
       CASE WHEN review_ts IS NOT NULL THEN 'in_treatment'
            WHEN triage_ts IS NOT NULL THEN 'awaiting_review' ELSE 'awaiting_triage' END AS phase,
       count(*) AS attendances, min(arrival_ts) AS oldest_arrival_ts
FROM ${attendance_outcomes}
WHERE outcome IS NULL
GROUP BY ALL
