WITH load_rows AS (
    SELECT snapshot_date, loaded_at, coalesce(loaded_at, '-infinity') AS turn, id,
           (name, brewery_type, nullif(country, ''), nullif(coalesce(state_province, state), ''), city, postal_code,
            coalesce(address_1, street), coalesce(address_2 || ' ' || address_3, address_2, address_3),
            longitude, latitude, phone, website_url) AS content
    FROM (SELECT DISTINCT * FROM (FROM bronze_breweries UNION ALL BY NAME FROM bronze_reloads))
),
loads AS (
    SELECT snapshot_date, loaded_at, turn, count(*) AS size, count(*) = count(DISTINCT id) AS passes
    FROM load_rows
    GROUP BY ALL
),
versions AS (
    SELECT snapshot_date, turn, size, (row_number() OVER in_order)::INT AS version,
           lag(turn) OVER in_order AS previous_turn, size - coalesce(lag(size) OVER in_order, 0) AS growth
    FROM loads
    WHERE passes
    WINDOW in_order AS (PARTITION BY snapshot_date ORDER BY turn)
),
compared AS (
    SELECT v.snapshot_date, v.turn, version, size, growth, count(*) - count(old.id) AS added_ids,
           count(old.id) FILTER (old.content IS DISTINCT FROM new.content) AS changed_ids
    FROM versions AS v
    JOIN load_rows AS new USING (snapshot_date, turn)
    LEFT JOIN load_rows AS old ON (old.snapshot_date, old.turn, old.id) = (v.snapshot_date, previous_turn, new.id)
    GROUP BY ALL
)
SELECT snapshot_date, loaded_at, version, compared.size AS row_count, added_ids, added_ids - growth AS removed_ids,
       changed_ids,
       (SELECT coalesce(sum(v.growth), 0)::BIGINT
        FROM versions AS v
        WHERE v.turn < l.turn OR v.turn = l.turn AND (l.loaded_at IS NULL OR v.snapshot_date <= l.snapshot_date)
       ) AS served_total
FROM loads AS l LEFT JOIN compared USING (snapshot_date, turn)
