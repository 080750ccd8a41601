SELECT snapshot_date, loaded_at, count(*) AS row_count, count(DISTINCT [id]) AS distinct_ids,
       count(*) - count(id) AS null_ids,
       CASE WHEN row_count > distinct_ids THEN 'non_unique' WHEN null_ids > 0 THEN 'null_key' ELSE 'pass' END AS verdict
FROM bronze_reloads
GROUP BY snapshot_date, loaded_at
