WITH bronze AS (
    SELECT * FROM bronze_breweries WHERE snapshot_date NOT IN (SELECT snapshot_date FROM bronze_reloads)
    UNION ALL BY NAME
    SELECT * EXCLUDE (loaded_at) FROM bronze_reloads
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY snapshot_date)
),
facts AS (
    SELECT snapshot_date, 'bronze' AS fact FROM bronze
    UNION ALL
    SELECT snapshot_date, 'distinct' FROM (SELECT DISTINCT * FROM bronze)
    UNION ALL
    SELECT snapshot_date, 'silver' FROM published_rows
    UNION ALL
    SELECT snapshot_date, 'missing'
    FROM (SELECT snapshot_date, id FROM bronze WHERE id IS NOT NULL EXCEPT SELECT snapshot_date, id FROM published_rows)
    UNION ALL
    SELECT snapshot_date, 'extra' FROM (SELECT snapshot_date, id FROM published_rows
           EXCEPT SELECT snapshot_date, id FROM bronze)
)
SELECT snapshot_date,
       count(*) FILTER (fact = 'bronze') AS bronze_rows,
       count(*) FILTER (fact = 'distinct') AS bronze_distinct_rows,
       count(*) FILTER (fact = 'silver') AS silver_rows,
       silver_rows AS gold_total,
       count(*) FILTER (fact = 'missing') AS missing_ids,
       count(*) FILTER (fact = 'extra') AS extra_ids,
       bronze_distinct_rows = silver_rows AND missing_ids = 0 AND extra_ids = 0 AS balanced
FROM facts
GROUP BY snapshot_date
