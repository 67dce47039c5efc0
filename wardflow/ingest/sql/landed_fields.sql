-- Each top-level field of each landed line that is a JSON object, with its last value.
SELECT DISTINCT ON (filepath, line_no, field.key) filepath, line_no, field.key AS field,
       field.value ->> '$' AS text,
       CASE field.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
            ELSE 'number' END AS json_type
FROM landing_lines,
     json_each(if(try(json_type(payload)) = 'OBJECT', payload, '{}')) field
ORDER BY filepath, line_no, field.key, field.id DESC
