-- The most recently recorded event of each attendance and type, null attendances included.
SELECT DISTINCT ON (attendance_id, event_type) *
FROM ${stage_events}
ORDER BY attendance_id, event_type, recorded_ts DESC NULLS LAST, event_ts DESC NULLS LAST,
         event_id DESC NULLS LAST
