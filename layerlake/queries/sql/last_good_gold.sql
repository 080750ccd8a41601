WITH served AS (
    SELECT report_date, (SELECT max(snapshot_date) FROM raw_days
           WHERE passes AND snapshot_date <= report_date) AS snapshot_date
    FROM (SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date),
          INTERVAL 1 DAY))::DATE AS report_date FROM raw_days)
)
SELECT report_date, brewery_type, country, region, snapshot_date, (report_date - snapshot_date)::INT AS age_days,
       brewery_count
FROM served JOIN published_counts USING (snapshot_date)
