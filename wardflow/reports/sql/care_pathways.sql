WITH steps AS (
    SELECT *, list_position(['ARRIVAL', 'TRIAGE_COMPLETED', 'CLINICAL_REVIEW_STARTED',
                             'DISCHARGE_HOME', 'TRANSFER_TO_WARD', 'LEFT_WITHOUT_BEING_SEEN'],
                            event_type) AS care_order
    FROM ${latest_event_per_type}
    WHERE event_ts IS NOT NULL AND care_order IS NOT NULL
),
followed AS (
    SELECT string_agg(event_type, '>' ORDER BY event_ts, care_order) AS pathway,
           date_diff('minute', min(event_ts), max(event_ts)) AS span
    FROM steps
    GROUP BY attendance_id
)
SELECT pathway, count(*) AS attendances, count(*) / (SELECT count(*) FROM followed) AS share,
       list(span ORDER BY span)[(count(*) + 1) // 2] AS median_span_mins
FROM followed
GROUP BY pathway
