SELECT snapshot_date, ['region', 'country', NULL, 'world'][grouping(country, region) + 1] AS level,
       grouping(brewery_type) = 1 AS all_types, brewery_type, country, region, count(DISTINCT id) AS brewery_count
FROM cleaned_rows
WHERE id IS NOT NULL
GROUP BY snapshot_date, ROLLUP (brewery_type), ROLLUP (country, region)
