WITH RECURSIVE parents AS (
    SELECT event_id, min(sent['supersedes_event_id']) AS parent_event_id
    FROM ${validated_lines}
    WHERE reasons = [] AND types['supersedes_event_id'] = 'string'
    GROUP BY event_id
),
rooted AS (
    SELECT event_id, parent_event_id AS root_event_id, 1::BIGINT AS depth
    FROM parents
    WHERE parent_event_id NOT IN (SELECT event_id FROM parents)
    UNION ALL
    SELECT parents.event_id, root_event_id, depth + 1
    FROM parents
    JOIN rooted ON parent_event_id = rooted.event_id
)
SELECT * FROM parents LEFT JOIN rooted USING (event_id)
