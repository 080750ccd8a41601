SELECT snapshot_date, brewery_type, country, region, count(id) AS brewery_count FROM raw_cleaned GROUP BY ALL
