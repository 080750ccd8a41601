SELECT snapshot_date,
       regexp_split_to_array(
           regexp_replace(regexp_replace(lower(trim(website_url, ' ')), '^https?://', ''), '^www\.', ''), '[/:?#]'
       )[1] AS host,
       count(DISTINCT id) AS brewery_count, count(DISTINCT country) AS country_count
FROM cleaned_rows
WHERE id IS NOT NULL AND contains(host, '.')
GROUP BY ALL
HAVING brewery_count > 1
