WITH RECURSIVE contacts AS MATERIALIZED (
    SELECT DISTINCT id, regexp_extract_all(phone, '[0-9]') AS digits,
           [lower(trim(coalesce(part, ''), ' ')) FOR part IN [country, city, address_1]] AS address
    FROM raw_cleaned
    WHERE id IS NOT NULL
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other_id FROM contacts AS a JOIN contacts AS b USING (digits)
    WHERE len(digits) >= 7 AND list_unique(digits) > 1
    UNION
    SELECT a.id, b.id FROM contacts AS a JOIN contacts AS b USING (address) WHERE NOT list_contains(address, '')
),
reachable AS (
    SELECT id, id AS other_id FROM contacts
    UNION
    SELECT r.id, l.other_id FROM reachable AS r JOIN links AS l ON l.id = r.other_id
)
SELECT id, min(other_id) AS cluster_id, count(DISTINCT other_id) AS cluster_size FROM reachable GROUP BY id
