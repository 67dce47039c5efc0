SELECT * EXCLUDE (patient_name),
       attendance_id IN (
           SELECT attendance_id FROM ${unloaded_events} WHERE upper(event_type) = 'ARRIVAL'
       ) AS arrival_pending
FROM ${stage_events}
ANTI JOIN ${latest_arrival} USING (attendance_id)
WHERE attendance_id IS NOT NULL
