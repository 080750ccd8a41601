SELECT id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(DISTINCT snapshot_date) AS days_seen,
       first(name ORDER BY snapshot_date, name NULLS LAST) AS first_name
FROM bronze_breweries
WHERE id IS NOT NULL
GROUP BY id
