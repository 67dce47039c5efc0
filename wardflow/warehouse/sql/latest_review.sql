SELECT attendance_id, event_ts AS clinic_review_ts
FROM ${latest_times}
WHERE event_type = 'CLINICAL_REVIEW_STARTED'
