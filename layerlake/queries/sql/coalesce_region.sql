SELECT snapshot_date, id, coalesce(state_province, state) AS region FROM bronze_breweries
