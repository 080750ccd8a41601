SELECT layer, snapshot_date, count(*) AS row_count, count(DISTINCT country) AS countries
FROM (
    SELECT 'bronze' AS layer, snapshot_date, country FROM bronze_breweries
    UNION ALL
    SELECT 'silver', snapshot_date, country FROM published_rows
    UNION ALL
    SELECT 'gold', snapshot_date, country FROM published_counts
)
GROUP BY ALL
