SELECT snapshot_date, left_column, right_column,
       count(*) FILTER (l IS NULL AND r IS NULL) AS both_null,
       count(l) FILTER (r IS NULL) AS left_only,
       count(r) FILTER (l IS NULL) AS right_only,
       count(*) FILTER (l = r) AS equal_rows,
       count(*) FILTER (l <> r) AS different_rows
FROM (
    SELECT snapshot_date, 'state_province' AS left_column, 'state' AS right_column, state_province AS l, state AS r
    FROM bronze_breweries
    UNION ALL
    SELECT snapshot_date, 'address_1', 'street', address_1, street FROM bronze_breweries
)
GROUP BY ALL
