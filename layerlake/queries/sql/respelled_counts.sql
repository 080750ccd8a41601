SELECT snapshot_date, brewery_type, coalesce(preferred_country, r.country) AS country,
       coalesce(preferred_region, r.region) AS region, count(DISTINCT id) AS brewery_count
FROM raw_cleaned AS r LEFT JOIN spellings AS s ON r.country = s.country AND r.region = s.region
WHERE id IS NOT NULL
GROUP BY ALL
