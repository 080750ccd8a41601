SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT id) AS breweries,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
FROM (
    SELECT id, snapshot_date, min(brewery_type) AS to_type,
           lag(to_type) OVER (PARTITION BY id ORDER BY snapshot_date) AS from_type
    FROM bronze_breweries
    WHERE id IS NOT NULL
    GROUP BY id, snapshot_date
    HAVING count(DISTINCT brewery_type) = 1
)
WHERE from_type <> to_type
GROUP BY ALL
