SELECT *,
       brewery_count / sum(brewery_count) OVER (PARTITION BY snapshot_date, country, region) AS region_share,
       sum(brewery_count) OVER (PARTITION BY snapshot_date, country, brewery_type)
           / sum(brewery_count) OVER (PARTITION BY snapshot_date, country) AS country_share,
       (rank() OVER (PARTITION BY snapshot_date, country, region ORDER BY brewery_count DESC))::INT AS type_rank
FROM (
    SELECT snapshot_date, brewery_type, country, region, count(DISTINCT id) AS brewery_count
    FROM cleaned_rows WHERE id IS NOT NULL GROUP BY ALL
)
