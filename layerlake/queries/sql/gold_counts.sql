SELECT snapshot_date, brewery_type, country, region, count(*) AS brewery_count
FROM cleaned_rows
WHERE snapshot_date IN (SELECT snapshot_date FROM cleaned_rows GROUP BY 1 HAVING count(*) = count(DISTINCT id))
GROUP BY ALL
