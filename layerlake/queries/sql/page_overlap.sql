SELECT snapshot_date, feed_id, id, count(*) AS deliveries, min(page) AS first_page, max(page) AS last_page
FROM page_records AS r
WHERE id IS NOT NULL AND page >= 1 AND NOT EXISTS (
    FROM usable_pages AS e
    WHERE e.snapshot_date = r.snapshot_date AND e.feed_id = r.feed_id AND e.verdict = 'empty' AND e.page BETWEEN 1
        AND r.page
)
GROUP BY ALL
HAVING count(*) > 1
