SELECT ['system_week', 'system', 'week', 'total'][grouping(source_system, week_start) + 1] AS level,
       source_system, week_start, count(*) AS attendances,
       count(*) FILTER (outcome = 'DISCHARGE_HOME') AS home,
       count(*) FILTER (outcome = 'TRANSFER_TO_WARD') AS ward,
       count(*) FILTER (outcome = 'LEFT_WITHOUT_BEING_SEEN') AS left_unseen,
       count(*) FILTER (outcome IS NULL) AS no_outcome, count(*) FILTER (stay_mins >= 0) AS timed,
       avg((stay_mins <= 240)::INT) FILTER (stay_mins >= 0) AS within_4h_share
FROM (SELECT *, date_trunc('week', arrival_ts)::DATE AS week_start FROM ${attendance_outcomes})
GROUP BY CUBE (source_system, week_start)
HAVING count(*) > 0
