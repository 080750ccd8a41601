SELECT snapshot_date, count(*) AS feeds, count(*) FILTER (outcome = 'complete') AS complete_feeds,
       feeds = complete_feeds AS published,
       if(published, (SELECT count(*) FROM extracted_rows AS r WHERE r.snapshot_date = s.snapshot_date),
           NULL) AS record_count
FROM feed_stops AS s
GROUP BY snapshot_date
