WITH listings AS (
    FROM (
        SELECT DISTINCT snapshot_date, id, lower(trim(COLUMNS(['country', 'city', 'postal_code', 'name']), ' '))
        FROM bronze_breweries
        WHERE id IS NOT NULL
    )
    WHERE COLUMNS(['country', 'city', 'postal_code', 'name']) <> ''
),
pairs AS (
    SELECT snapshot_date, a.id AS id_a, b.id AS id_b,
           regexp_extract_all(a.name, '(?s).') AS letters_a, regexp_extract_all(b.name, '(?s).') AS letters_b,
           list_distinct(letters_a || letters_b) AS alphabet
    FROM listings AS a JOIN listings AS b USING (snapshot_date, country, city, postal_code)
    WHERE a.id < b.id AND abs(length(a.name) - length(b.name)) <= 2
),
-- DuckDB counts edits in bytes, so each pair of names is first respelled with one byte per letter.
distances AS (
    SELECT *, levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_a], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_b], '')
    ) AS edits
    FROM pairs
)
SELECT id_a, id_b, min(edits)::INT AS name_edits, count(DISTINCT snapshot_date) AS days
FROM distances
WHERE edits <= 2
GROUP BY ALL
