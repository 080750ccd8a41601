SELECT snapshot_date, id, s.country, s.region,
       CASE WHEN coalesce(s.country, '') = '' OR coalesce(s.region, '') = '' THEN 'no_location'
            WHEN k.country IS NULL THEN 'unknown_location'
            WHEN longitude + latitude + min_longitude + max_longitude + min_latitude + max_latitude IS NULL THEN NULL
            WHEN longitude NOT BETWEEN min_longitude AND max_longitude THEN 'outside_region'
            WHEN latitude NOT BETWEEN min_latitude AND max_latitude THEN 'outside_region' END AS finding,
       count(*) AS row_count
FROM silver_breweries AS s LEFT JOIN known_regions AS k ON s.country = k.country AND s.region = k.region
WHERE finding IS NOT NULL
GROUP BY ALL
