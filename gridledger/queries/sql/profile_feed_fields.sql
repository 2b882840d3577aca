WITH RECURSIVE $feed,
json_values(payload_id, calendar_year, path, content) AS (
    SELECT payload_id, calendar_year, '$', body::JSON FROM documents WHERE usable
    UNION ALL
    SELECT payload_id, calendar_year, path || child.key, coalesce(child.value, 'null'::JSON)
    FROM (
        SELECT payload_id, calendar_year, path, unnest(CASE json_type(content)
            WHEN 'ARRAY' THEN [{key: '[]', value: element} FOR element IN json_extract(content, '$[*]')]
            WHEN 'OBJECT' THEN [{key: '.' || member[1], value: member[2]}
                                FOR member IN list_zip(json_keys(content), json_extract(content, '$.*'))] END) AS child
        FROM json_values)
),
objects AS (SELECT payload_id, calendar_year, path, json_keys(content) AS keys
            FROM json_values WHERE json_type(content) = 'OBJECT'),
typed AS (
    SELECT payload_id, calendar_year, path, content ->> '$' AS text,
           CASE WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE replace(lower(json_type(content)), 'varchar', 'string') END AS json_type
    FROM json_values
    UNION ALL
    SELECT payload_id, calendar_year, path || '.' || key, NULL, 'absent'
    FROM objects JOIN (SELECT DISTINCT path, unnest(keys) AS key FROM objects) USING (path)
    WHERE NOT list_contains(keys, key)
)
SELECT calendar_year, path, json_type, count(*) AS occurrences, count(DISTINCT payload_id) AS documents,
       count(try_cast(regexp_extract(text, '^ *[+-]?[0-9]+ *$') AS INT)) FILTER (json_type = 'string') AS integer_texts
FROM typed
GROUP BY ALL
