WITH sizes AS (
    SELECT snapshot_date, count(*) AS row_count, count(DISTINCT id) AS ids FROM bronze_breweries GROUP BY 1
)
SELECT c.snapshot_date, s.ids IS NULL AS is_missing, coalesce(s.row_count, 0) AS row_count,
       coalesce(s.ids, 0) AS distinct_ids, p.snapshot_date AS previous_date, s.ids / nullif(p.ids, 0) AS id_ratio
FROM (SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
      FROM sizes) AS c
LEFT JOIN sizes AS s ON s.snapshot_date = c.snapshot_date
ASOF LEFT JOIN sizes AS p ON c.snapshot_date > p.snapshot_date
