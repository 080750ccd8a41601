WITH days AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date FROM cleaned_rows GROUP BY 1
),
folders AS (
    SELECT snapshot_date, next_date, country, region,
           list_sort(list(row(id, name, brewery_type, city, postal_code, address_1, address_2,
                              longitude, latitude, phone, website_url))) AS content
    FROM cleaned_rows JOIN days USING (snapshot_date)
    GROUP BY ALL
)
SELECT coalesce(n.snapshot_date, o.next_date) AS snapshot_date,
       coalesce(n.country, o.country) AS country, coalesce(n.region, o.region) AS region,
       CASE WHEN o.content IS NULL THEN 'added'
            WHEN n.content IS NULL THEN 'removed'
            WHEN n.content IS NOT DISTINCT FROM o.content THEN 'kept'
            ELSE 'rewritten' END AS action,
       coalesce(len(n.content), 0) AS row_count
FROM folders AS n
FULL JOIN (FROM folders WHERE next_date IS NOT NULL) AS o
  ON n.snapshot_date = o.next_date AND n.country IS NOT DISTINCT FROM o.country AND n.region IS NOT DISTINCT
  FROM o.region
