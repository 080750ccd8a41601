SELECT snapshot_date, brewery_type, country, region, count(id) AS brewery_count FROM cleaned_rows GROUP BY ALL
