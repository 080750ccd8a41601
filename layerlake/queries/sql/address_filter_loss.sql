SELECT snapshot_date, brewery_type, nullif(country, '') AS country,
       nullif(coalesce(state_province, state), '') AS region,
       count(address_2) AS kept_rows,
       count(*) FILTER (address_2 IS NULL) AS lost_rows,
       count(address_3) FILTER (address_2 IS NULL) AS lost_with_address_3,
       lost_rows / count(*) AS lost_share
FROM raw_distinct
WHERE id IS NOT NULL
GROUP BY 1, 2, 3, 4
