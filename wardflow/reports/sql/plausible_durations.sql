-- One row per attendance and measure whose minutes are neither null nor negative.
SELECT source_system, arrival_ts, replace(name, '_mins', '') AS measure, mins
FROM ${attendance_outcomes} UNPIVOT (mins FOR name IN (triage_mins, review_mins, stay_mins))
WHERE mins >= 0
