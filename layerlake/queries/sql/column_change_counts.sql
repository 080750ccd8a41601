WITH sole_values AS (
    SELECT snapshot_date, row_id, column_name, min(value) AS value
    FROM raw_values WHERE row_id IS NOT NULL GROUP BY ALL HAVING count(*) = 1
),
compared AS (
    SELECT n.snapshot_date, n.column_name, n.row_id, o.value AS old_value, n.value AS new_value
    FROM sole_values AS n
    JOIN raw_days AS d USING (snapshot_date)
    JOIN sole_values AS o ON o.snapshot_date = d.previous_date AND o.row_id = n.row_id AND o.column_name = n.column_name
)
SELECT snapshot_date, column_name, count(row_id) AS compared_ids,
       count(new_value) FILTER (old_value IS NULL) AS filled,
       count(old_value) FILTER (new_value IS NULL) AS cleared,
       count(*) FILTER (old_value <> new_value) AS replaced
FROM (SELECT DISTINCT snapshot_date, column_name FROM raw_values WHERE column_name <> 'id')
LEFT JOIN compared USING (snapshot_date, column_name)
WHERE snapshot_date > (SELECT min(snapshot_date) FROM raw_days)
GROUP BY ALL
