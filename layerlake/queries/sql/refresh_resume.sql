WITH days AS (
    SELECT snapshot_date,
           snapshot_date IN (FROM extracted_days) AS extracted,
           (SELECT count(*) FROM extracted_rows AS r WHERE r.snapshot_date = d.snapshot_date) AS raw_rows,
           coalesce(sum(brewery_count), 0)::BIGINT AS cleaned_rows,
           count(brewery_count) AS groups
    FROM (SELECT DISTINCT snapshot_date FROM feed_pages) AS d LEFT JOIN extracted_counts USING (snapshot_date)
    GROUP BY snapshot_date
),
states AS (
    SELECT *, CASE WHEN NOT extracted THEN 'skipped' WHEN raw_rows > 0 AND groups = 0 THEN 'failed'
           ELSE 'done' END AS silver
    FROM days
)
SELECT snapshot_date, 'bronze' AS layer, if(extracted, 'done', 'failed') AS state,
       if(extracted, raw_rows, NULL) AS row_count
FROM states
UNION ALL
SELECT snapshot_date, 'silver', silver, if(silver = 'done', cleaned_rows, NULL) FROM states
UNION ALL
SELECT snapshot_date, 'gold', if(silver = 'done', 'done', 'skipped'), if(silver = 'done', groups, NULL) FROM states
