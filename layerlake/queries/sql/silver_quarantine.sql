SELECT * EXCLUDE (copies),
       CASE WHEN id IS NULL THEN 'null_id'
            WHEN count(*) OVER (PARTITION BY snapshot_date, id) > 1 THEN 'conflicting_id'
            ELSE 'published' END AS disposition
FROM raw_cleaned
