WITH taken AS (
    SELECT snapshot_date, id, brewery_type, country, region FROM cleaned_rows
    UNION ALL
    SELECT snapshot_date, id, brewery_type, country, region FROM raw_cleaned
    WHERE snapshot_date NOT IN (SELECT snapshot_date FROM cleaned_rows)
),
padding AS (
    SELECT unnest((SELECT list(DISTINCT snapshot_date) FROM taken)) AS snapshot_date, NULL AS id, *
    FROM (SELECT DISTINCT brewery_type, country, region FROM taken WHERE id IS NOT NULL)
)
SELECT snapshot_date, brewery_type, country, region, count(DISTINCT id) AS brewery_count,
       brewery_count - lag(brewery_count) OVER (PARTITION BY brewery_type, country,
           region ORDER BY snapshot_date) AS count_change
FROM (FROM taken WHERE id IS NOT NULL UNION ALL FROM padding)
GROUP BY 1, 2, 3, 4
