SELECT snapshot_date, feed_id, page, attempt, verdict,
       CASE WHEN verdict IN ('ok', 'empty') THEN len(objects) END AS record_count, is_final
FROM assessed_requests
