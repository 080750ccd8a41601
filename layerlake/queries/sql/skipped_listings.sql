SELECT id, lag(snapshot_date) OVER in_order AS last_seen, snapshot_date AS seen_again,
       (day_number - lag(day_number) OVER in_order - 1)::INT AS missed_snapshots
FROM (SELECT DISTINCT snapshot_date, id FROM bronze_breweries WHERE id IS NOT NULL) JOIN raw_days USING (snapshot_date)
WINDOW in_order AS (PARTITION BY id ORDER BY snapshot_date)
QUALIFY missed_snapshots > 0
