SELECT snapshot_date, brewery_type, country, region, count(*) AS brewery_count FROM legacy_rows GROUP BY ALL
