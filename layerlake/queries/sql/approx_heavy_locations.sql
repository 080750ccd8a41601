SELECT country, region, city, sum(copies)::BIGINT AS estimated_rows
FROM raw_cleaned
GROUP BY ALL
HAVING 200 * estimated_rows >= (SELECT count(*) FROM bronze_breweries)
