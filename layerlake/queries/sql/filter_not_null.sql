SELECT * FROM bronze_breweries WHERE address_2 IS NOT NULL
