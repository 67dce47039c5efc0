-- Each text under an add-one model of the words of the texts marked `training`; '' is the end.
WITH tokens AS (
    SELECT doc_id, training, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ), '')) AS token
    FROM documents
),
counts AS (
    SELECT token, count(*) FILTER (training) AS trained FROM tokens GROUP BY token
),
model AS (
    SELECT *, sum(trained) OVER () AS total, count(*) FILTER (trained > 0) OVER () AS kinds
    FROM counts
)
SELECT
    doc_id,
    count(*) AS n_tokens,
    count(*) FILTER (trained > 0) AS n_known,
    CAST(any_value(total) AS BIGINT) AS train_tokens,
    sum(log10((trained + 1) / (total + kinds + 1))) AS base_score
FROM tokens JOIN model USING (token)
GROUP BY doc_id
