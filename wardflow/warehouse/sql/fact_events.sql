SELECT e.* EXCLUDE (patient_name), v.patient_sk
FROM ${stage_events} e
LEFT JOIN ${dim_patient} v
       ON v.patient_key = e.patient_key AND v.from_dttm <= e.event_ts
      AND e.event_ts <= coalesce(v.to_dttm, TIMESTAMP '9999-01-01')
