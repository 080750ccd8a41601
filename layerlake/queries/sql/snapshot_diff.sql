WITH today AS (
    SELECT r.* EXCLUDE (copies) FROM raw_distinct AS r WHERE id IS NOT NULL
),
yesterday AS (
    SELECT t.* REPLACE (next_date AS snapshot_date) FROM today AS t JOIN raw_days USING (snapshot_date)
)
SELECT DISTINCT snapshot_date, id, previous_date,
       CASE WHEN NOT EXISTS (FROM yesterday AS y WHERE y.snapshot_date = d.snapshot_date AND y.id = d.id) THEN 'added'
            WHEN NOT EXISTS (FROM today AS t WHERE t.snapshot_date = d.snapshot_date AND t.id = d.id) THEN 'removed'
            ELSE 'changed' END AS change
FROM ((FROM today EXCEPT FROM yesterday) UNION ALL (FROM yesterday EXCEPT FROM today)) AS d
JOIN raw_days USING (snapshot_date)
WHERE previous_date IS NOT NULL
