SELECT id, country, region, latitude AS true_longitude, longitude AS true_latitude,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM silver_breweries JOIN known_regions USING (country, region)
WHERE id IS NOT NULL
  AND latitude BETWEEN min_longitude AND max_longitude AND longitude BETWEEN min_latitude AND max_latitude
  AND NOT (longitude BETWEEN min_longitude AND max_longitude AND latitude BETWEEN min_latitude AND max_latitude)
GROUP BY ALL
