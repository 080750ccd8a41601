SELECT snapshot_date, rule, count(*) AS checked_rows, count(*) FILTER (broken) AS failed_rows
FROM (
    SELECT snapshot_date,
           trim(coalesce(name, ''), ' ') = '' AS name_present,
           trim(coalesce(address_1, ''), ' ') = '' AS address_present,
           trim(coalesce(country, ''), ' ') = '' OR trim(coalesce(region, ''), ' ') = '' AS location_present,
           brewery_type IS NULL OR brewery_type NOT IN (SELECT brewery_type FROM known_types) AS type_known,
           (longitude IS NULL) <> (latitude IS NULL) AS coordinates_paired,
           longitude NOT BETWEEN -180 AND 180 OR latitude NOT BETWEEN -90 AND 90 AS coordinates_in_range,
           NOT regexp_matches(website_url, '^[Hh][Tt][Tt][Pp][Ss]?://') AS website_scheme
    FROM silver_breweries
)
UNPIVOT INCLUDE NULLS (broken FOR rule IN (COLUMNS(* EXCLUDE (snapshot_date))))
GROUP BY ALL
