WITH loads AS (
    SELECT DISTINCT * FROM (FROM bronze_breweries UNION ALL BY NAME FROM bronze_reloads)
),
shown AS (
    SELECT snapshot_date, max(loaded_at) AS loaded_at
    FROM (SELECT snapshot_date, loaded_at FROM loads GROUP BY 1, 2 HAVING count(*) = count(DISTINCT id))
    GROUP BY 1
)
SELECT l.snapshot_date, brewery_type, nullif(country, '') AS country,
       nullif(coalesce(state_province, state), '') AS region, count(*) AS brewery_count, l.loaded_at
FROM loads AS l JOIN shown AS s ON l.snapshot_date = s.snapshot_date AND l.loaded_at IS NOT DISTINCT FROM s.loaded_at
GROUP BY ALL
