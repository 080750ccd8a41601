SELECT brewery_type, country, region, count(DISTINCT id) AS brewery_count
FROM (FROM raw_cleaned WHERE id IS NOT NULL QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY id))
GROUP BY ALL
