SELECT *, (
    SELECT count(DISTINCT r.recorded_ts)
    FROM raw_ed_events r
    WHERE r.event_id IS NOT DISTINCT FROM e.event_id AND r.recorded_ts <= '2026-04-30 18:00:00'
) AS outranked_versions
FROM ${stage_events} e
WHERE recorded_ts > '2026-04-30 18:00:00'
