SELECT snapshot_date, id, coalesce(address_2 || ' ' || address_3, address_2, address_3) AS address_2
FROM bronze_breweries
