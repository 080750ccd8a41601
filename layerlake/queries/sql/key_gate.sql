SELECT layer, snapshot_date, count(*) AS row_count, count(DISTINCT [id]) AS distinct_ids,
       count(*) - count(id) AS null_ids,
       CASE WHEN row_count > distinct_ids THEN 'non_unique' WHEN null_ids > 0 THEN 'null_key' ELSE 'pass' END AS verdict
FROM (
    SELECT 'bronze' AS layer, snapshot_date, id FROM bronze_breweries
    UNION ALL
    SELECT 'silver', snapshot_date, id FROM silver_breweries
)
GROUP BY layer, snapshot_date
