SELECT snapshot_date, count(DISTINCT [id]) AS distinct_keys FROM bronze_breweries GROUP BY 1
