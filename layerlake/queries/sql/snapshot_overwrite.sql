SELECT * FROM bronze_breweries WHERE snapshot_date NOT IN (SELECT snapshot_date FROM bronze_reloads)
UNION ALL BY NAME
SELECT * EXCLUDE (loaded_at) FROM bronze_reloads QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY snapshot_date)
