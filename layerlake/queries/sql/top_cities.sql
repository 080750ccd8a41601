SELECT snapshot_date, country, region,
       (row_number() OVER (PARTITION BY snapshot_date, country, region ORDER BY count(DISTINCT id) DESC,
           city))::INT AS place,
       city, count(DISTINCT id) AS brewery_count
FROM cleaned_rows
WHERE id IS NOT NULL AND city <> ''
GROUP BY snapshot_date, country, region, city
QUALIFY place <= 3
