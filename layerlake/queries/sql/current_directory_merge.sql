SELECT * EXCLUDE (snapshot_date, copies),
       min(snapshot_date) OVER (PARTITION BY id) AS first_seen,
       snapshot_date AS last_seen,
       id IN (
           SELECT id FROM bronze_breweries WHERE id IS NOT NULL
                  AND snapshot_date = (SELECT max(snapshot_date) FROM raw_days)
       ) AS is_listed
FROM (FROM raw_cleaned WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY snapshot_date, id) = 1)
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY id)
