SELECT snapshot_date, id, coalesce(address_1, street) AS address_1 FROM bronze_breweries
