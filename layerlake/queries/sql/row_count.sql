SELECT snapshot_date, count(*) AS row_count FROM bronze_breweries GROUP BY 1
