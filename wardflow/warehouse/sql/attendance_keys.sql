SELECT attendance_id, source_system, patient_key FROM ${stage_events} GROUP BY ALL
