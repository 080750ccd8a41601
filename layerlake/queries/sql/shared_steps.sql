-- Named steps that every other file in this folder may refer to.
requests AS (
    SELECT DISTINCT * FROM feed_pages
),
assessed_requests AS (
    SELECT *,
           CASE WHEN status IS NULL THEN 'no_response'
                WHEN status <> 200 THEN 'bad_status'
                WHEN objects IS NULL THEN 'bad_body'
                WHEN len([o FOR o IN objects IF json_type(o) = 'OBJECT']) <> len(objects) THEN 'bad_body'
                WHEN len(objects) = 0 THEN 'empty'
                ELSE 'ok' END AS verdict,
           attempt = max(attempt) OVER (PARTITION BY snapshot_date, feed_id, page) AS is_final
    FROM (
        SELECT *, CASE WHEN json_type(parsed) = 'ARRAY' THEN json_extract(parsed, '$[*]') END AS objects
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS parsed FROM requests)
    )
),
usable_pages AS (
    SELECT * FROM assessed_requests WHERE is_final AND verdict IN ('ok', 'empty')
),
feed_stops AS (
    SELECT snapshot_date, feed_id, page AS stop_page,
           CASE WHEN verdict IS NULL THEN 'missing_page'
                WHEN verdict = 'empty' THEN 'complete'
                WHEN verdict = 'bad_body' THEN 'bad_body'
                ELSE 'bad_status' END AS outcome
    FROM (SELECT snapshot_date, feed_id, unnest(range(1, count(*) + 2)) AS page FROM requests GROUP BY 1, 2)
    LEFT JOIN (SELECT * FROM assessed_requests WHERE is_final) USING (snapshot_date, feed_id, page)
    WHERE verdict IS DISTINCT FROM 'ok'
    QUALIFY page = min(page) OVER (PARTITION BY snapshot_date, feed_id)
),
page_objects AS (
    SELECT snapshot_date, feed_id, page, generate_subscripts(objects, 1)::INT AS position, unnest(objects) AS object
    FROM usable_pages
),
page_fields AS (
    SELECT *, json_extract(object, '$."' || field_name || '"') AS value,
           field_name IN ('id', 'name', 'brewery_type', 'address_1', 'address_2', 'address_3', 'city',
                          'state_province', 'postal_code', 'country', 'longitude', 'latitude', 'phone',
                          'website_url', 'state', 'street') AS is_declared
    FROM (SELECT *, unnest(json_keys(object)) AS field_name FROM page_objects)
),
page_records AS (
    SELECT snapshot_date, feed_id, page, position,
           object ->> 'id' AS id,
           object ->> 'name' AS name,
           object ->> 'brewery_type' AS brewery_type,
           object ->> 'address_1' AS address_1,
           object ->> 'address_2' AS address_2,
           object ->> 'address_3' AS address_3,
           object ->> 'city' AS city,
           object ->> 'state_province' AS state_province,
           object ->> 'postal_code' AS postal_code,
           object ->> 'country' AS country,
           if(regexp_full_match(object ->> 'longitude', number), object ->> 'longitude', NULL)::DOUBLE AS longitude,
           if(regexp_full_match(object ->> 'latitude', number), object ->> 'latitude', NULL)::DOUBLE AS latitude,
           object ->> 'phone' AS phone,
           object ->> 'website_url' AS website_url,
           object ->> 'state' AS state,
           object ->> 'street' AS street
    FROM (SELECT *, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?' AS number FROM page_objects)
),
extracted_days AS (
    SELECT snapshot_date FROM feed_stops GROUP BY 1 HAVING bool_and(outcome = 'complete')
),
extracted_rows AS (
    SELECT page_records.* EXCLUDE (feed_id, page, position)
    FROM page_records JOIN feed_stops USING (snapshot_date, feed_id)
    WHERE page >= 1 AND page < stop_page AND snapshot_date IN (FROM extracted_days)
),
extracted_counts AS (
    SELECT snapshot_date, brewery_type, nullif(country, '') AS country,
           nullif(coalesce(state_province, state), '') AS region, count(*) AS brewery_count
    FROM (
        SELECT * FROM (SELECT DISTINCT * FROM extracted_rows)
        WINDOW same_day AS (PARTITION BY snapshot_date)
        QUALIFY count(*) OVER same_day = count(DISTINCT id) OVER same_day
    )
    GROUP BY ALL
),
raw_distinct AS (
    SELECT *, count(*) AS copies FROM bronze_breweries GROUP BY ALL
),
-- One row per distinct raw row, in cleaned form.
raw_cleaned AS (
    SELECT snapshot_date, id, name, brewery_type, nullif(country, '') AS country,
           nullif(coalesce(state_province, state), '') AS region, city, postal_code,
           coalesce(address_1, street) AS address_1,
           coalesce(address_2 || ' ' || address_3, address_2, address_3) AS address_2,
           longitude, latitude, phone, website_url, copies
    FROM raw_distinct
),
-- One row per distinct raw row and field, with the value as text.
raw_values AS (
    SELECT snapshot_date, row_id, copies, column_name, value
    FROM (SELECT snapshot_date, id AS row_id, copies, COLUMNS(* EXCLUDE (snapshot_date, copies))::VARCHAR
          FROM (SELECT * REPLACE (longitude + 0.0 AS longitude, latitude + 0.0 AS latitude) FROM raw_distinct))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (snapshot_date, row_id, copies))))
),
raw_days AS (
    SELECT snapshot_date,
           row_number() OVER in_order AS day_number,
           lag(snapshot_date) OVER in_order AS previous_date,
           lead(snapshot_date) OVER in_order AS next_date,
           count(*) = count(DISTINCT id) AS passes,
           sum(copies) = count(DISTINCT id) AS passes_strictly
    FROM raw_distinct
    GROUP BY snapshot_date
    WINDOW in_order AS (ORDER BY snapshot_date)
),
spellings AS (
    SELECT country, region, row_count,
           first(country) OVER most_used_first AS preferred_country,
           first(region) OVER most_used_first AS preferred_region
    FROM (
        SELECT country, region, sum(copies)::BIGINT AS row_count,
               [regexp_replace(trim(lower(nfc_normalize(part)), ' '), ' +', ' ', 'g')
                   FOR part IN [country, region]] AS family
        FROM raw_cleaned
        WHERE country IS NOT NULL AND region IS NOT NULL
        GROUP BY country, region
    )
    WINDOW most_used_first AS (PARTITION BY family ORDER BY row_count DESC, country, region)
    QUALIFY count(*) OVER (PARTITION BY family) > 1
),
published_rows AS (
    SELECT * EXCLUDE (copies) FROM raw_cleaned WHERE snapshot_date IN (SELECT snapshot_date FROM raw_days WHERE passes)
),
published_counts AS (
    SELECT snapshot_date, brewery_type, country, region, count(*) AS brewery_count FROM published_rows GROUP BY ALL
),
legacy_rows AS (
    SELECT snapshot_date, id, name, brewery_type, nullif(country, '') AS country,
           nullif(coalesce(state_province, state), '') AS region, city, postal_code,
           coalesce(address_1, street) AS address_1, address_2 || ' ' || coalesce(address_3, '') AS address_2,
           longitude, latitude, phone, website_url
    FROM bronze_breweries AS raw
    WHERE raw.address_2 IS NOT NULL AND snapshot_date IN (SELECT snapshot_date FROM raw_days WHERE passes_strictly)
),
cleaned_rows AS (
    SELECT * REPLACE (nullif(country, '') AS country, nullif(region, '') AS region) FROM silver_breweries
),
located_rows AS (
    SELECT * FROM silver_breweries
    WHERE id IS NOT NULL AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
      AND NOT (longitude = 0 AND latitude = 0)
),
sites AS (
    SELECT DISTINCT snapshot_date, id, longitude, latitude FROM located_rows
),
-- Includes all pairs up to one kilometre apart, since a hundredth of a degree of latitude is more than that.
site_pairs AS (
    SELECT a.snapshot_date, a.id, a.longitude, a.latitude, b.id AS other_id,
           2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                   * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
           ))) AS metres
    FROM (SELECT *, floor(latitude * 100) + unnest([-1, 0, 1]) AS band FROM sites) AS a
    JOIN sites AS b ON a.snapshot_date = b.snapshot_date AND a.band = floor(b.latitude * 100) AND a.id <> b.id
)
