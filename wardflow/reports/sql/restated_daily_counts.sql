WITH versions AS (
    SELECT *, event_ts::DATE AS event_date,
           event_date + INTERVAL 1 DAY + INTERVAL 30 MINUTE AS reported_at
    FROM ${event_version_history}
    WHERE event_ts IS NOT NULL
)
SELECT source_system, event_date, event_type,
       count(*) FILTER (known_from <= reported_at) - count(*) FILTER (known_to <= reported_at)
           AS first_reported,
       count(*) - count(known_to) AS known_now, known_now - first_reported AS restated_by
FROM versions
GROUP BY source_system, event_date, event_type
HAVING first_reported + known_now > 0
