SELECT snapshot_date, country, region, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       min(id) AS min_id, max(id) AS max_id
FROM cleaned_rows
GROUP BY ALL
