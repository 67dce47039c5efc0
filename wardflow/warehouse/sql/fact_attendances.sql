SELECT k.attendance_id, k.source_system, m.arrival_ts, m.review_ts, m.triage_ts, m.discharge_ts,
       date_diff('minute', m.arrival_ts, m.review_ts) AS arrival_to_review_mins,
       date_diff('minute', m.arrival_ts, m.triage_ts) AS arrival_to_triage_mins,
       date_diff('minute', m.arrival_ts, m.discharge_ts) AS arrival_to_discharge_mins,
       k.patient_key, v.patient_sk
FROM ${attendance_keys} k
LEFT JOIN ${attendance_milestones} m USING (attendance_id)
LEFT JOIN ${dim_patient} v
       ON v.patient_key = k.patient_key AND v.from_dttm <= m.arrival_ts
      AND m.arrival_ts <= coalesce(v.to_dttm, TIMESTAMP '9999-01-01')
