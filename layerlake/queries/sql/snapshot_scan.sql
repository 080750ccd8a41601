SELECT * FROM bronze_breweries WHERE snapshot_date = (SELECT max(snapshot_date) FROM bronze_breweries)
