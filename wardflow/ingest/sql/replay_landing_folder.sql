SELECT event_id, attendance_id, patient_id, event_type, event_ts, recorded_ts, source_system,
       patient_name, sent['supersedes_event_id'] AS supersedes_event_id,
       CASE WHEN types['attributes'] = 'object' THEN sent['attributes'] ->> 'triage_category' END
           AS triage_category,
       try_strptime(regexp_extract(filepath, 'year=\d{4}/month=\d\d/day=\d\d/'),
                    'year=%Y/month=%m/day=%d/')::DATE AS landed_date
FROM ${validated_lines}
WHERE reasons = []
