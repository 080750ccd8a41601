SELECT snapshot_date, count(*) - count(id) AS null_keys FROM bronze_breweries GROUP BY 1
