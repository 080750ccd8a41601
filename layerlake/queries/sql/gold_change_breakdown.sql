WITH members AS (
    SELECT DISTINCT snapshot_date, id, [brewery_type, country, region] AS place FROM raw_cleaned WHERE id IS NOT NULL
),
former_members AS (
    SELECT next_date AS snapshot_date, id, place FROM members JOIN raw_days USING (snapshot_date)
),
facts AS (
    SELECT *, 'now' AS fact FROM members
    UNION ALL
    SELECT *, 'before' FROM former_members
    UNION ALL
    SELECT *, if(EXISTS (FROM former_members AS f WHERE f.snapshot_date = n.snapshot_date AND f.id = n.id), 'in',
           'added')
    FROM (FROM members EXCEPT FROM former_members) AS n
    UNION ALL
    SELECT *, if(EXISTS (FROM members AS m WHERE m.snapshot_date = g.snapshot_date AND m.id = g.id), 'out', 'removed')
    FROM (FROM former_members EXCEPT FROM members) AS g
)
SELECT snapshot_date, place[1] AS brewery_type, place[2] AS country, place[3] AS region,
       count(*) FILTER (fact = 'before') AS previous_count,
       count(*) FILTER (fact = 'added') AS added,
       count(*) FILTER (fact = 'in') AS moved_in,
       count(*) FILTER (fact = 'out') AS moved_out,
       count(*) FILTER (fact = 'removed') AS removed,
       count(*) FILTER (fact = 'now') AS brewery_count
FROM facts
WHERE snapshot_date > (SELECT min(snapshot_date) FROM raw_days)
GROUP BY ALL
