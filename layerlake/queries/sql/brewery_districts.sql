WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT snapshot_date, id, other_id FROM site_pairs WHERE metres <= 500
),
reachable AS (
    SELECT snapshot_date, id, id AS other_id FROM links
    UNION
    SELECT r.snapshot_date, r.id, l.other_id
    FROM reachable AS r JOIN links AS l ON l.snapshot_date = r.snapshot_date AND l.id = r.other_id
)
SELECT snapshot_date, id, min(other_id) AS district_id, count(DISTINCT other_id) AS district_size
FROM reachable
GROUP BY ALL
HAVING district_size >= 3
