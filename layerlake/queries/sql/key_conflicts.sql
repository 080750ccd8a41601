SELECT snapshot_date, row_id AS id, row_count, variants,
       coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (spellings > 1), '') AS differing_columns
FROM (
    SELECT snapshot_date, row_id, column_name, sum(copies)::BIGINT AS row_count, count(*) AS variants,
           count(DISTINCT [value]) AS spellings
    FROM raw_values
    GROUP BY ALL
)
WHERE row_count > 1 OR row_id IS NULL
GROUP BY ALL
