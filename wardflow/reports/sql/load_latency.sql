WITH messages AS (
    SELECT min(ingestion_ts)::DATE AS load_date, min(ingestion_ts) - recorded_ts AS latency
    FROM raw_ed_events
    WHERE event_id IS NOT NULL AND recorded_ts IS NOT NULL
    GROUP BY event_id, recorded_ts
)
SELECT load_date, count(*) AS messages, count(*) FILTER (latency < INTERVAL 0 MINUTE) AS negative,
       count(*) FILTER (latency BETWEEN INTERVAL 0 MINUTE AND INTERVAL 15 MINUTE) AS within_15,
       count(*) FILTER (latency > INTERVAL 15 MINUTE AND latency <= INTERVAL 30 MINUTE)
           AS within_30,
       count(*) FILTER (latency > INTERVAL 30 MINUTE) AS late,
       (within_15 + within_30) / nullif(count(*) - negative, 0) AS on_time_share
FROM messages
GROUP BY load_date
