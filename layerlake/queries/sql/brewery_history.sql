WITH present AS (
    FROM (SELECT DISTINCT snapshot_date, id, name, brewery_type, country, region, city FROM raw_cleaned
          WHERE id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY snapshot_date, id) = 1
),
runs AS (
    SELECT *, day_number - row_number() OVER (PARTITION BY id, name, brewery_type, country, region,
           city ORDER BY day_number) AS run
    FROM present JOIN raw_days USING (snapshot_date)
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY min(snapshot_date)))::INT AS version,
       min(snapshot_date) AS valid_from, last(next_date ORDER BY snapshot_date) AS valid_to,
       name, brewery_type, country, region, city
FROM runs
GROUP BY id, name, brewery_type, country, region, city, run
