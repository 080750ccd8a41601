SELECT s.snapshot_date, s.feed_id, outcome, stop_page,
       coalesce(sum(len(objects)), 0)::BIGINT AS record_count,
       count(*) FILTER (len(objects) < 200) AS short_pages
FROM feed_stops AS s
LEFT JOIN usable_pages AS p
  ON p.snapshot_date = s.snapshot_date AND p.feed_id = s.feed_id AND p.page >= 1 AND p.page < s.stop_page
GROUP BY ALL
