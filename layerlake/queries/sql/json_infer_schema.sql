SELECT snapshot_date, field_name,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            ELSE 'string' END AS inferred_type,
       count(kind) AS value_count, is_declared
FROM (SELECT *, nullif(json_type(value), 'NULL') AS kind FROM page_fields)
GROUP BY snapshot_date, field_name, is_declared
