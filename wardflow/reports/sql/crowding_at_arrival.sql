WITH visits AS (FROM ${attendance_outcomes} WHERE source_system IS NOT NULL)
SELECT v.attendance_id, v.source_system, v.arrival_ts, v.review_mins,
       count(o.attendance_id) AS already_present,
       count(o.attendance_id) FILTER (o.review_ts IS NULL OR o.review_ts > v.arrival_ts)
           AS awaiting_review
FROM visits v
LEFT JOIN visits o
       ON o.source_system = v.source_system AND o.arrival_ts < v.arrival_ts
      AND o.departure_ts > v.arrival_ts
GROUP BY v.attendance_id, v.source_system, v.arrival_ts, v.review_mins
